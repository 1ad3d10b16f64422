"""Reproducible splits, folds and shards.

Randomness comes from :func:`keyed_uniform`, a hash of (seed, tag, key), so
every assignment is independent of partitioning and identical when a lost
task is recomputed.  Exact split sizes need positions in hash order; those
come from the distributed row numbers of :mod:`auditlake.operators.rank`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.columns import keyed_uniform
from auditlake.operators.rank import global_row_number, top_k


def position_within(df: DataFrame, group_cols, order_by, out: str = "pos") -> DataFrame:
    """0-based position of each row within its group under a total order.

    Rows are numbered table-wide in (group, order) order, then shifted by the
    first number of their group; the per-group starts are a grouped aggregate,
    so a large group never lands in a single task.
    """
    groups = list(group_cols)
    numbered = global_row_number(df, [F.col(g).asc_nulls_first() for g in groups] + order_by,
                                 "_g_row")
    starts = numbered.groupBy(*groups).agg(F.min("_g_row").alias("_g_start"),
                                           F.count(F.lit(1)).alias("_g_size"))
    return (numbered.join(starts, groups, "inner")
                    .withColumn(out, F.col("_g_row") - F.col("_g_start"))
                    .drop("_g_row", "_g_start"))


def group_split(df: DataFrame, group: str, test: float = 0.15, val: float = 0.15,
                seed: int = 42) -> DataFrame:
    """Assign whole groups (e.g. patients) to train / validation / test.

    Of P groups, round(test*P) go to test and round(val/(1-test) * (P - test))
    to validation (rounding half to even), in keyed-hash order.  Returns the
    input rows with a ``split`` column.
    """
    groups = df.select(group).distinct().withColumn("_u", keyed_uniform(group, seed, "group"))
    ranked = global_row_number(groups, [F.col("_u").asc(), F.col(group).asc()], "_pos")
    p = groups.agg(F.count(F.lit(1)).cast("double")).scalar()
    n_test = F.bround(F.lit(test) * p, 0)
    n_val = F.bround(F.lit(val / (1.0 - test)) * (p - n_test), 0)
    assigned = ranked.select(group, F.when(F.col("_pos") <= n_test, "test")
                                     .when(F.col("_pos") <= n_test + n_val, "validation")
                                     .otherwise("train").alias("split"))
    return df.join(assigned, group, "inner")


def check_disjoint_groups(split_df: DataFrame, group: str, split: str = "split") -> None:
    """Raise when any group appears in more than one split."""
    bad = (split_df.groupBy(group).agg(F.count_distinct(split).alias("_k"))
                   .filter(F.col("_k") > 1).limit(1).count())
    if bad:
        raise ValueError(f"some {group} values appear in more than one split")


def split_report(split_df: DataFrame, group: str, split: str = "split") -> DataFrame:
    """Groups and rows per split."""
    return split_df.groupBy(split).agg(F.count_distinct(group).alias("groups"),
                                       F.count(F.lit(1)).alias("rows"))


def split_overlap(split_df: DataFrame, key: str, split: str = "split",
                  names=("train", "validation", "test")) -> DataFrame:
    """Distinct keys present in both splits of every unordered pair.

    Each key's set of splits (bounded by the number of split names) is
    collected once; pairs are then counted with array tests, without joins.
    """
    sets = split_df.groupBy(key).agg(F.collect_set(split).alias("_s"))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    agg = sets.agg(*[F.count_if(F.array_contains("_s", a) & F.array_contains("_s", b))
                     .alias(f"p{i}") for i, (a, b) in enumerate(pairs)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("split_a"), F.lit(b).alias("split_b"),
                 F.col(f"p{i}").cast("long").alias("shared"))
        for i, (a, b) in enumerate(pairs)])).alias("r")).select("r.*")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5,
                     seed: int = 42) -> DataFrame:
    """Within each class, rows in keyed-hash order get fold = position mod k,
    so per class the fold sizes differ by at most one."""
    keyed = df.withColumn("_u", keyed_uniform(key, seed, "fold"))
    pos = position_within(keyed, [label], [F.col("_u").asc(), F.col(key).asc()])
    return pos.withColumn("fold", F.pmod(F.col("pos"), F.lit(k)).cast("int")).drop(
        "pos", "_u", "_g_size")


def stratified_split(df: DataFrame, key: str, label: str, fractions: dict,
                     seed: int = 42) -> DataFrame:
    """Per class of n_c rows, round(f * n_c) rows (half to even) go to each
    named split in ``fractions``; the remaining rows go to ``'train'``.
    Rows are taken in keyed-hash order."""
    keyed = df.withColumn("_u", keyed_uniform(key, seed, "strat"))
    pos = position_within(keyed, [label], [F.col("_u").asc(), F.col(key).asc()])
    n = F.col("_g_size").cast("double")
    expr = None
    cum = F.lit(0.0)
    for name, frac in fractions.items():
        cum = cum + F.bround(F.lit(frac) * n, 0)
        cond = F.col("pos") < cum
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return pos.withColumn("split", expr.otherwise(F.lit("train"))).drop("pos", "_u", "_g_size")


def uniform_shards(df: DataFrame, key: str, n_shards: int, seed: int = 42) -> DataFrame:
    """Deal rows in keyed-hash order into shards 0..N-1; with n = qN + r the
    first r shards get q + 1 rows and the rest q."""
    keyed = df.withColumn("_u", keyed_uniform(key, seed, "shard"))
    ranked = global_row_number(keyed, [F.col("_u").asc(), F.col(key).asc()], "_pos")
    n = keyed.agg(F.count(F.lit(1))).scalar()
    q = F.floor(n / n_shards)
    r = n - q * n_shards
    pos0 = F.col("_pos") - 1
    big = r * (q + 1)
    shard = F.when(pos0 < big, F.floor(pos0 / (q + 1))).otherwise(
        r + F.floor((pos0 - big) / F.greatest(q, F.lit(1))))
    return ranked.withColumn("shard", shard.cast("int")).drop("_u", "_pos")


def shuffle_labels(df: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """Permute one column across rows: the label of the row at position i in
    key order moves to the row at position i in keyed-hash order."""
    by_key = global_row_number(df.select(key, label), [F.col(key).asc()], "_i").select(
        "_i", F.col(label).alias("_shuffled"))
    by_hash = global_row_number(df.withColumn("_u", keyed_uniform(key, seed, "perm")),
                                [F.col("_u").asc(), F.col(key).asc()], "_i")
    return (by_hash.join(by_key, "_i", "inner").drop(label, "_u", "_i")
                   .withColumnRenamed("_shuffled", label))


def sample_n(df: DataFrame, key: str, n: int, by=None, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows without replacement (all rows of a smaller group),
    overall or per group of ``by``.

    Rows are ordered by a keyed uniform draw, so the sample depends only on
    (seed, key), not on partitioning, and a retried task reproduces it.
    """
    drawn = df.withColumn("_u", keyed_uniform(key, seed, "sample"))
    return top_k(drawn, [F.col("_u"), F.col(key)], n, by, "draw_order").drop("_u")
