"""Join helpers with an explicit policy for small sides.

A side is broadcast only when its size has been checked: either the caller
passes a row bound that is verified with a bounded count, or the join is left
to adaptive execution, which measures the shuffled side at run time and
switches to a broadcast hash join only below
``spark.sql.adaptive.autoBroadcastJoinThreshold``; above it the sort-merge
join stays in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               max_rows: int | None = None) -> DataFrame:
    """Join ``big`` to a side expected to be small.

    With ``max_rows`` the bound is checked and the side broadcast when it
    holds; otherwise (or when the check fails) the planner decides from
    measured sizes.
    """
    if max_rows is not None and bounded_rows(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def enrich(fact: DataFrame, dim: DataFrame, on, cols, found: str | None = None) -> DataFrame:
    """Many-to-one left join of selected dimension columns (one dim row per key).

    ``found`` names a column that tells whether the key has a dimension row.
    """
    keys = [on] if isinstance(on, str) else list(on)
    dim = dim.dropDuplicates(keys).select(*keys, *cols)
    if not found:
        return fact.join(dim, keys, "left")
    joined = fact.join(dim.withColumn(found, F.lit(True)), keys, "left")
    return joined.withColumn(found, F.coalesce(found, F.lit(False)))


#: Bits of the set that :func:`likely_among` sends to every task: at most 1,048,576 words of 64 bits.
KEY_BITS = 1 << 26


def likely_among(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """``rows`` whose key ``on`` is among ``keys``, and some few others; all rows of a key stay or go together.

    Put before a shuffle, it keeps most rows that a later join drops from being moved.  Each key sets
    one bit of a set whose size is bounded, so many keys let more other rows pass but none is lost.
    An exact semi join right after it is of no use: Spark would run that one first.
    """
    place = F.pmod(F.xxhash64(on), F.lit(KEY_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    word = F.floor(place / 64)
    held = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return (rows.withColumns({"_at": word, "_own": bit}).join(F.broadcast(held), F.col("_at") == F.col("_word"))
                .where(F.col("_bits").bitwiseAND(F.col("_own")) != 0).select(*(f"`{c}`" for c in rows.columns)))
