"""Table-wide ranks, running totals and quantile scores without a
single-partition window.

An unpartitioned ``Window.orderBy`` moves every row into one task.  Here the
rows are range-partitioned on the sort key instead (Spark samples the
boundaries), sorted inside each partition, numbered locally, and shifted by
the sizes of the partitions before them.  The offsets table has one row per
partition -- a bound fixed by the partition count -- so broadcasting it is
safe at any data size.  The sort key must be a total order (end it with a
unique key) so that the numbering is well defined.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.functions.shipping import ship_by_value
from auditlake.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return int(partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _ranged(df: DataFrame, order_by: list[Column], partitions: int | None) -> DataFrame:
    """Range-partitioned, locally sorted rows, materialised once.

    Range boundaries come from a sample whose outcome depends on the order in
    which shuffled rows arrive, so two evaluations of the same plan may cut
    the partitions differently.  The numbering and the per-partition sizes
    must see the same cut: the sorted partitions are checkpointed to the
    shared folder (fault tolerant, unlike a local checkpoint) and both are
    computed from that copy.
    """
    n = _partitions(df, partitions)
    ensure_checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).checkpoint(
        eager=True)


def _offsets(sizes: DataFrame, size_col: str, out: str) -> DataFrame:
    """Exclusive prefix sums over the (few) per-partition sizes."""
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(sizes.select(
        "_pid", F.coalesce(F.sum(size_col).over(w), F.lit(0)).alias(out)))


def global_row_number(df: DataFrame, order_by: list[Column], out: str = "row_no",
                      partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row in the total order ``order_by``."""
    ranged = _ranged(df, order_by, partitions).withColumn(
        "_mid", F.monotonically_increasing_id())
    ranged = (ranged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
                    .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    return (ranged.join(_offsets(sizes, "_n", "_off"), "_pid", "inner")
                  .withColumn(out, (F.col("_off") + F.col("_local") + 1).cast("long"))
                  .drop("_mid", "_pid", "_local", "_off"))


def running_totals(df: DataFrame, order_by: list[Column], values: list[str],
                   outs: list[str], partitions: int | None = None,
                   row_number: str | None = None) -> DataFrame:
    """Add ``outs[i]`` = sum of ``values[i]`` over all rows up to and including
    this one in the total order ``order_by`` (and, when ``row_number`` names a
    column, the 1-based position in that order -- from the same pass).

    Within a partition the running sums are a vectorised ``cumsum`` over Arrow
    batches (``mapInPandas``); partition totals are prefix-summed on a table
    with one row per partition and added back.
    """
    if row_number:
        out = running_totals(df.withColumn("_one", F.lit(1)), order_by, values + ["_one"],
                             outs + ["_row_no"], partitions)
        return out.withColumn(row_number, F.col("_row_no").cast("long")).drop("_one", "_row_no")
    ranged = _ranged(df, order_by, partitions).withColumn("_pid", F.spark_partition_id())
    locals_ = [f"_local_{i}" for i in range(len(values))]
    schema = T.StructType(list(ranged.schema.fields)
                          + [T.StructField(c, T.DoubleType()) for c in locals_])

    def local_cumsum(batches):
        carry = np.zeros(len(values))
        for pdf in batches:
            for i, v in enumerate(values):
                x = pd.to_numeric(pdf[v], errors="coerce").fillna(0.0).to_numpy(dtype=float)
                sums = np.cumsum(x) + carry[i]
                if len(sums):
                    carry[i] = float(sums[-1])
                pdf[locals_[i]] = sums
            yield pdf

    local = ranged.mapInPandas(local_cumsum, schema)
    totals = ranged.groupBy("_pid").agg(*[F.sum(F.col(v).cast("double")).alias(f"_t{i}")
                                          for i, v in enumerate(values)])
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    bases = F.broadcast(totals.select("_pid", *[
        F.coalesce(F.sum(f"_t{i}").over(w), F.lit(0.0)).alias(f"_b{i}")
        for i in range(len(values))]))
    out = local.join(bases, "_pid", "inner")
    for i, o in enumerate(outs):
        out = out.withColumn(o, F.col(f"_b{i}") + F.col(locals_[i]))
    return out.drop("_pid", *locals_, *[f"_b{i}" for i in range(len(values))])


def running_total(df: DataFrame, order_by: list[Column], value: str, out: str,
                  partitions: int | None = None) -> DataFrame:
    return running_totals(df, order_by, [value], [out], partitions)


def _same_as_previous(keys: pd.DataFrame, last: tuple | None) -> np.ndarray:
    """Per row, whether its group key equals the row before it (nulls equal)."""
    n = len(keys)
    same = np.ones(n, dtype=bool)
    for i, col in enumerate(keys.columns):
        cur = keys[col]
        prev = cur.shift(1)
        if n:
            prev.iloc[0] = None if last is None else last[i]
        eq = (cur == prev) | (cur.isna() & prev.isna())
        same &= eq.to_numpy(dtype=bool)
    if n and last is None:
        same[0] = False
    return same


def grouped_running_totals(df: DataFrame, groups: list[str], order_by: list[Column],
                           values: list[str], outs: list[str],
                           partitions: int | None = None) -> DataFrame:
    """Running sums of ``values`` restarted in every group, in ``order_by``.

    Rows are range-partitioned in one table-wide order (groups first), so a
    large group spans several tasks instead of one.  Each task sums its rows
    restarting at every group change; a group continued from earlier tasks
    then gets the totals it had there, from a table with one row per (task,
    group) piece -- at most groups + partitions rows -- joined back (Spark
    broadcasts it when it is small).  The locally summed rows are
    checkpointed once so the pieces and the sums see the same partition cut.
    """
    n = _partitions(df, partitions)
    ensure_checkpoint_dir(df.sparkSession)
    order = [F.col(g).asc_nulls_first() for g in groups] + list(order_by)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id()))
    locals_ = [f"_local_{i}" for i in range(len(values))]
    schema = T.StructType(list(ranged.schema.fields)
                          + [T.StructField(c, T.DoubleType()) for c in locals_])

    def local_group_cumsum(batches):
        last, carry = None, np.zeros(len(values))
        for pdf in batches:
            if not len(pdf):
                continue
            same = _same_as_previous(pdf[groups], last)
            segment = np.cumsum(~same)
            continues = bool(same[0])
            for i, v in enumerate(values):
                x = pd.to_numeric(pdf[v], errors="coerce").fillna(0.0).to_numpy(dtype=float)
                sums = pd.Series(x).groupby(segment).cumsum().to_numpy()
                if continues:
                    sums[segment == 0] += carry[i]
                pdf[locals_[i]] = sums
                carry[i] = float(sums[-1])
            last = tuple(pdf[groups].iloc[-1])
            yield pdf

    local = ranged.mapInPandas(local_group_cumsum, schema).checkpoint(eager=True)
    pieces = local.groupBy("_pid", *groups).agg(*[
        F.sum(F.col(v).cast("double")).alias(f"_t{i}") for i, v in enumerate(values)])
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    carries = pieces.select("_pid", *[F.col(g).alias(f"_k{j}") for j, g in enumerate(groups)],
                            *[F.coalesce(F.sum(f"_t{i}").over(before), F.lit(0.0))
                              .alias(f"_c{i}") for i in range(len(values))])
    cond = [local["_pid"] == carries["_pid"]] + [
        local[g].eqNullSafe(carries[f"_k{j}"]) for j, g in enumerate(groups)]
    out = local.join(carries, cond, "inner")
    for i, o in enumerate(outs):
        out = out.withColumn(o, F.col(f"_c{i}") + F.col(locals_[i]))
    return out.select(*df.columns, *outs)


def exact_quantiles(df: DataFrame, groups: list[str], value: str, probs: list[float],
                    out: str = "quantiles") -> DataFrame:
    """Per group, the array ``out`` of exact quantiles, interpolated at ``p * (n - 1)``; nulls don't count.

    ``percentile`` gathers a counter per distinct value in one task.  Here the counts are summed up in
    sorted order over all tasks, and each group only picks the values at the places it needs.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).cast("double").alias("_value"))
              .agg(F.count(F.lit(1)).alias("_n")))
    ranked = grouped_running_totals(counts, groups, [F.col("_value")], ["_n"], ["_upto"])
    sizes = ranked.groupBy(*(F.col(g).alias(f"_g{i}") for i, g in enumerate(groups))).agg(F.sum("_n").alias("_size"))
    same = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]
    ranked = ranked.join(sizes, same)
    place = [F.lit(float(p)) * (F.col("_size") - 1) for p in probs]

    def at(index):
        return F.max(F.when((F.col("_upto") - F.col("_n") <= index) & (index < F.col("_upto")), F.col("_value")))

    picked = ranked.groupBy(*groups).agg(*(c for i, h in enumerate(place) for c in (
        at(F.floor(h)).alias(f"_low{i}"), at(F.ceil(h)).alias(f"_high{i}"), F.max(h - F.floor(h)).alias(f"_part{i}"))))
    between = [F.when(F.col(f"_part{i}") == 0, F.col(f"_low{i}")).otherwise(
        (1 - F.col(f"_part{i}")) * F.col(f"_low{i}") + F.col(f"_part{i}") * F.col(f"_high{i}")) for i in range(len(probs))]
    return picked.select(*groups, F.array(*between).alias(out))


def quantile_bin(position, n, k: int) -> Column:
    """Quantile score of the ``position``-th of ``n`` ranked rows in ``k`` bins:
    max(1, ceil((position - 1) * k / (n - 1))) in exact integer arithmetic,
    and 1 when n = 1."""
    pos = F.col(position) if isinstance(position, str) else position
    num = (pos - 1) * k
    den = F.col(n) - 1 if isinstance(n, str) else F.lit(n - 1)
    ceil_div = F.floor((num + den - 1).cast("decimal(38,0)") / den.cast("decimal(38,0)"))
    return F.when(den <= 0, F.lit(1)).otherwise(
        F.greatest(F.lit(1), ceil_div)).cast("int")


ship_by_value(__name__)


def top_k(df: DataFrame, order_by: list[Column], k: int, by=None,
          out: str = "rank") -> DataFrame:
    """The first ``k`` rows in the total order ``order_by``, overall or within
    each group of ``by``, numbered 1..k in ``out``.

    Overall this is ``orderBy(...).limit(k)``: every task keeps its own
    first ``k`` rows and only those are merged.  Per group it is a
    ``row_number`` filter, which Spark plans as a partial group limit before
    the shuffle, so a group holding most rows still sends at most ``k`` rows
    per task across the network.  ``order_by`` should be a total order, or
    ties fall arbitrarily.
    """
    if not by:
        ranked = df.orderBy(*order_by).limit(k)
        return ranked.withColumn(out, F.row_number().over(Window.orderBy(*order_by)))
    w = Window.partitionBy(*[F.col(c) for c in by]).orderBy(*order_by)
    return df.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= k)
