"""Column expressions shared by the jobs.  All are JVM-side built-ins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _epoch_ntz() -> Column:
    """The epoch as a wall-clock timestamp; differences against it are zone-free."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_days(end, start) -> Column:
    """Whole days of elapsed time, floored: -1 h gives -1 and 23 h gives 0.

    ``datediff`` counts calendar-date changes and ``timestamp_diff('DAY')``
    truncates toward zero, so neither matches a floored elapsed time.
    """
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), col(ts))


_STRICT_TS = r"\A(?!0000)(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"


def parse_strict_timestamp(text) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text to ``timestamp_ntz``; anything else is null.

    The text must match the pattern exactly and name a real calendar instant,
    so empty strings, ``N/A``, zero dates and impossible days all give null.
    """
    c = col(text)
    parts = [F.regexp_extract(c, _STRICT_TS, i).cast("int") for i in range(1, 7)]
    made = F.try_make_timestamp_ntz(*parts[:5], parts[5].cast("decimal(8,6)"))
    return F.when(c.rlike(_STRICT_TS), made).cast("timestamp_ntz")


def exact_sum(c) -> Column:
    """Order-independent sum of short decimals stored as double.

    Summing as decimal gives the same total whatever the partitioning, so money
    totals are stable from run to run; the result is cast back to double.
    """
    return F.sum(col(c).cast("decimal(38,10)")).cast("double")


def exact_mean(c) -> Column:
    return (exact_sum(c) / F.count(col(c))).cast("double")


def safe_div(num, den) -> Column:
    """num / den, or 0 when the denominator is 0 or null."""
    return F.when(col(den) == 0, F.lit(0.0)).otherwise(
        F.try_divide(col(num).cast("double"), col(den).cast("double"))).cast("double")


def keyed_uniform(key, seed: int = 42, tag: str = "", *more) -> Column:
    """Uniform draw in [0, 1) that depends only on (seed, tag, key, *more).

    Unlike ``rand(seed)`` it does not depend on partitioning or task order, so
    random splits are reproducible on any cluster layout and survive retries.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(str(tag)), col(key), *[col(m) for m in more])
    bits = F.shiftright(h, 11).bitwiseAND(F.lit((1 << 52) - 1))
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


def count_true(*conds) -> Column:
    """Number of true conditions among ``conds`` (null counts as false)."""
    return reduce(lambda a, b: a + b,
                  [F.when(c, 1).otherwise(0) for c in conds]).cast("int")


def round_half_up(c, digits: int) -> Column:
    """Round half away from zero (Spark's ``round``) at the output boundary."""
    return F.round(col(c).cast("double"), digits)


def log1p_cols(df, cols):
    """Replace each of ``cols`` by log(1 + value): tail compression for counts."""
    return df.withColumns({c: F.log1p(F.col(c).cast("double")) for c in cols})


def clip(c, lo=None, hi=None) -> Column:
    """Cap a column to [lo, hi]; null stays null (``least`` and ``greatest``
    would skip the null and return the bound instead)."""
    x = col(c)
    out = x
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(x.isNull(), F.lit(None)).otherwise(out)


def cut_labels(edges, include_lowest: bool = False) -> list[str]:
    """Interval names of right-closed bins, e.g. ``(-7, 0]``; with
    ``include_lowest`` the first is closed on both sides."""
    edges = list(edges)
    return [f"{'[' if include_lowest and i == 0 else '('}{edges[i]:g}, {edges[i + 1]:g}]"
            for i in range(len(edges) - 1)]


def cut(c, edges, labels=None, include_lowest: bool = False) -> Column:
    """Right-closed bins ``(e[i], e[i+1]]`` as labels; outside values are null.

    With ``include_lowest`` the first bin also takes a value equal to the
    lowest edge.  Without labels a bin is named by its interval
    (:func:`cut_labels`).  ``Bucketizer`` bins are left-closed, hence this chain.
    """
    edges = list(edges)
    if labels is None:
        labels = cut_labels(edges, include_lowest)
    if len(labels) != len(edges) - 1:
        raise ValueError("cut needs one label per bin")
    x = col(c)
    out = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        inside = (x >= F.lit(lo)) if (include_lowest and i == 0) else (x > F.lit(lo))
        cond = inside & (x <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


#: Broad age bands of a decade ordinal ('[0-10)' is 0): upper ordinal, label.
BROAD_AGE_BANDS = [(3, "Young (<40)"), (5, "Middle (40–60)"), (7, "Older (60–80)")]
ELDERLY_BAND = "Elderly (80+)"


def age_to_broad(ordinal) -> Column:
    """Decade ordinal to a broad age band; null stays null."""
    x = col(ordinal)
    out = None
    for upper, label in BROAD_AGE_BANDS:
        out = F.when(x <= upper, label) if out is None else out.when(x <= upper, label)
    return F.when(x.isNull(), F.lit(None)).otherwise(out.otherwise(ELDERLY_BAND))
