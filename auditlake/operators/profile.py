"""Profiling and data-quality summaries.

Each summary scans its table once: per-column counts are computed together in
a single aggregate (or one unpivot followed by one grouped aggregate), never
one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.columns import round_half_up
from auditlake.session import materialize


def _q(c: str) -> str:
    return f"`{c}`"


def missing_summary(df: DataFrame, table: str) -> DataFrame:
    """Null count and percent (2 dp) of each column with nulls, highest first."""
    aggs = [F.count_if(F.col(_q(c)).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_null"))
        for i, c in enumerate(df.columns)])).alias("s")
    long = wide.select("_rows", stack).select("_rows", "s.*")
    return (long.filter(F.col("n_null") > 0)
                .select(F.lit(table).alias("table_name"), "column_name",
                        F.col("n_null").cast("long"),
                        round_half_up(100.0 * F.col("n_null") / F.col("_rows"), 2)
                        .alias("null_pct")))


def sentinel_summary(df: DataFrame, token: str = "?") -> DataFrame:
    """Cells exactly equal to ``token`` per string column (no trimming)."""
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    aggs = [F.count_if(F.col(_q(c)) == F.lit(token)).alias(f"n{i}") for i, c in enumerate(cols)]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_sentinel"))
        for i, c in enumerate(cols)])).alias("s")
    return (wide.select("_rows", stack).select("_rows", "s.*")
                .filter(F.col("n_sentinel") > 0)
                .select("column_name", F.col("n_sentinel").cast("long"),
                        round_half_up(100.0 * F.col("n_sentinel") / F.col("_rows"), 2)
                        .alias("pct"))
                .orderBy(F.col("n_sentinel").desc(), "column_name"))


def duplicate_summary(df: DataFrame, subset=None, pct_digits: int = 3) -> DataFrame:
    """Total rows, rows beyond the first per group of identical rows (nulls
    equal), their percent and the number of repeated groups."""
    keys = [F.col(_q(c)) for c in (subset or df.columns)]
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    agg = groups.agg(F.sum("_n").alias("total_rows"),
                     F.sum(F.col("_n") - 1).alias("duplicate_rows"),
                     F.count_if(F.col("_n") > 1).alias("groups"))
    return agg.select(
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("long").alias("duplicate_rows"),
        round_half_up(F.when(F.col("total_rows") > 0, 100.0 * F.col("duplicate_rows")
                             / F.col("total_rows")).otherwise(0.0), pct_digits)
        .alias("duplicate_pct"),
        F.col("groups").cast("long"))


def schema_audit(df: DataFrame, table: str, n_samples: int = 3) -> DataFrame:
    """Per column: Spark type, distinct non-null values, nulls, percents and
    the smallest distinct values as text (see :func:`schema_audit_tables`)."""
    return schema_audit_tables({table: df}, n_samples)


def schema_audit_tables(tables: dict, n_samples: int = 3) -> DataFrame:
    """:func:`schema_audit` of several tables in one pass.

    Every table is unpivoted to (table, column, value-as-text) and the union
    is reduced by one grouped aggregate on (table, column, value); the
    per-column figures and samples come from that reduced set, written once,
    so the whole audit is one set of shuffles however many tables it covers.
    """
    names = list(tables)
    spark = tables[names[0]].sparkSession
    longs, meta = [], []
    for ti, name in enumerate(names):
        df = tables[name]
        fields = df.schema.fields
        pairs = F.explode(F.array(*[
            F.struct(F.lit(i).alias("ci"), F.col(_q(f.name)).cast("string").alias("v"))
            for i, f in enumerate(fields)])).alias("p")
        longs.append(df.select(pairs).select(F.lit(ti).alias("ti"), "p.*"))
        meta += [(ti, name, i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    long = longs[0]
    for part in longs[1:]:
        long = long.unionByName(part)
    keys = ["ti", "ci"]
    # Written once: both the per-column figures and the samples read it, and
    # a recomputation would re-scan and re-shuffle every table.
    per_value = materialize(long.groupBy("ti", "ci", "v").agg(F.count(F.lit(1)).alias("n")),
                            "schema-audit-values")
    # A table's rows are the counts of its first column's values, nulls included.
    rows = per_value.filter(F.col("ci") == 0).groupBy("ti").agg(F.sum("n").alias("n_rows"))
    per_col = per_value.groupBy(*keys).agg(
        F.count_if(F.col("v").isNotNull()).alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("n_null"))
    # The k smallest values per column: a row_number filter, which Spark turns
    # into a per-partition group limit before the shuffle.
    first_k = (per_value.filter(F.col("v").isNotNull())
               .withColumn("_rn", F.row_number().over(
                   Window.partitionBy(*keys).orderBy("v")))
               .filter(F.col("_rn") <= n_samples)
               .groupBy(*keys).agg(F.array_sort(F.collect_list("v")).alias("samples")))
    per_col = per_col.join(first_k, keys, "left")
    columns = spark.createDataFrame(
        meta, "ti int, table_name string, ci int, column_name string, dtype string")
    n_null = F.coalesce("n_null", F.col("n_rows"))
    n_distinct = F.coalesce("n_distinct", F.lit(0))
    return (columns.join(rows, "ti", "left").fillna(0, ["n_rows"]).join(per_col, keys, "left")
                   .select("table_name", "column_name", "dtype",
                           F.col("n_rows").cast("long"), n_distinct.cast("long")
                           .alias("n_distinct"), n_null.cast("long").alias("n_null"),
                           round_half_up(F.when(F.col("n_rows") > 0, 100.0 * n_null
                                                / F.col("n_rows")).otherwise(0.0), 2)
                           .alias("null_pct"),
                           round_half_up(F.when(F.col("n_rows") > 0, 100.0 * n_distinct
                                                / F.col("n_rows")).otherwise(0.0), 2)
                           .alias("unique_pct"),
                           F.coalesce("samples", F.array().cast("array<string>"))
                           .alias("samples"),
                           "ti", "ci")
                   .orderBy("ti", "ci").drop("ti", "ci"))


def missing_patterns(df: DataFrame, columns=None) -> DataFrame:
    """Which columns are null together: one row per non-empty null pattern."""
    cols = list(columns or df.columns)
    pattern = F.array_sort(F.filter(F.array(*[
        F.when(F.col(_q(c)).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull()))
    total = df.agg(F.count(F.lit(1))).scalar()
    return (df.select(pattern.alias("pattern"))
              .filter(F.size("pattern") > 0)
              .groupBy("pattern").agg(F.count(F.lit(1)).alias("rows"))
              .select("pattern", F.col("rows").cast("long"),
                      round_half_up(100.0 * F.col("rows") / total, 2).alias("pct")))


def orphan_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                relation: str) -> DataFrame:
    """Distinct non-null child keys and those with no parent (``left_anti``)."""
    keys = child.select(F.col(child_key).alias("k")).filter(F.col("k").isNotNull()).distinct()
    parents = parent.select(F.col(parent_key).alias("k")).filter(F.col("k").isNotNull())
    flagged = keys.join(parents.distinct().withColumn("_hit", F.lit(True)), "k", "left")
    return flagged.agg(F.count(F.lit(1)).alias("child_distinct"),
                       F.count_if(F.col("_hit").isNull()).alias("orphans")).select(
        F.lit(relation).alias("relation"), F.col("child_distinct").cast("long"),
        F.col("orphans").cast("long"),
        round_half_up(F.when(F.col("child_distinct") > 0,
                             100.0 * F.col("orphans") / F.col("child_distinct"))
                      .otherwise(0.0), 2).alias("orphan_pct"))


def rule_counts(df: DataFrame, rules: dict) -> DataFrame:
    """For each rule (name -> (operand columns, violation predicate)): rows
    where all operands are non-null, violations among them and the percent.
    All rules are evaluated in one aggregate."""
    aggs = []
    for i, (name, (operands, pred)) in enumerate(rules.items()):
        checked = None
        for c in operands:
            cond = F.col(_q(c)).isNotNull()
            checked = cond if checked is None else checked & cond
        aggs.append(F.count_if(checked).alias(f"c{i}"))
        aggs.append(F.count_if(checked & pred).alias(f"v{i}"))
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"c{i}").alias("n_checked"),
                 F.col(f"v{i}").alias("violations"))
        for i, name in enumerate(rules)])).alias("s")
    return wide.select(stack).select("s.*").select(
        "rule", F.col("n_checked").cast("long"), F.col("violations").cast("long"),
        round_half_up(F.when(F.col("n_checked") > 0, 100.0 * F.col("violations")
                             / F.col("n_checked")).otherwise(0.0), 2).alias("pct"))


def key_multiplicity(df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct entities, rows per entity (mean and largest) and how
    many entities have one row or several; a null key is no entity."""
    per = (df.filter(F.col(_q(key)).isNotNull())
             .groupBy(F.col(_q(key))).agg(F.count(F.lit(1)).alias("_n")))
    summary = per.agg(F.count(F.lit(1)).alias("entities"),
                      F.count_if(F.col("_n") > 1).alias("with_several"),
                      F.count_if(F.col("_n") == 1).alias("with_one"),
                      F.max("_n").alias("most_rows"))
    rows = df.agg(F.count(F.lit(1))).scalar()
    return summary.select(
        rows.cast("long").alias("rows"), F.col("entities").cast("long"),
        F.when(F.col("entities") > 0, rows / F.col("entities")).cast("double")
        .alias("rows_per_entity"),
        F.coalesce("most_rows", F.lit(0)).cast("long").alias("most_rows"),
        F.col("with_several").cast("long"), F.col("with_one").cast("long"),
        round_half_up(F.when(F.col("entities") > 0, 100.0 * F.col("with_several")
                             / F.col("entities")).otherwise(0.0), 2).alias("several_pct"))


def check_schema(df: DataFrame | None, table: str, required: dict) -> list[str]:
    """Required columns of ``table`` that ``df`` lacks (all of them when the
    table is absent).  A table without a contract in ``required`` passes."""
    wanted = required.get(table)
    if wanted is None:
        return []
    if df is None:
        return list(wanted)
    have = set(df.columns)
    return [c for c in wanted if c not in have]


def schema_report(spark, tables: dict, required: dict) -> DataFrame:
    """One row per table: present, column counts, missing required columns
    and whether it passes.  Reads schemas only, never rows."""
    rows = []
    for name, df in tables.items():
        missing = check_schema(df, name, required)
        rows.append((name, df is not None, None if df is None else len(df.columns),
                     len(required.get(name, [])), missing, not missing))
    return spark.createDataFrame(
        rows, "table_name string, present boolean, columns int, required_columns int, "
              "missing_columns array<string>, passes boolean")
