"""Cleaning operators: sentinels to null, ordered cohort filters with a
removal report, constant fills and one row per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.commerce import first_per_key


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def replace_sentinels(df: DataFrame, tokens=("?",), columns=None) -> DataFrame:
    """Exact sentinel texts become null in every string column."""
    cols = set(columns or string_columns(df))
    tokens = list(tokens)
    return df.select(*[
        F.when(F.col(f"`{c}`").isin(tokens), F.lit(None).cast("string"))
         .otherwise(F.col(f"`{c}`")).alias(c) if c in cols else F.col(f"`{c}`")
        for c in df.columns])


def filter_steps(df: DataFrame, steps: list) -> tuple[DataFrame, DataFrame]:
    """Apply ordered keep-predicates; report rows removed by each step.

    ``steps`` is a list of (name, keep predicate).  A row is charged to the
    first step it fails, so the report is computed in one aggregate over the
    input; a null predicate counts as failing.
    """
    first_fail = None
    for name, keep in reversed(steps):
        cond = F.coalesce(keep, F.lit(False))
        first_fail = (F.when(~cond, F.lit(name)) if first_fail is None
                      else F.when(~cond, F.lit(name)).otherwise(first_fail))
    tagged = df.withColumn("_fail", first_fail)
    kept = tagged.filter(F.col("_fail").isNull()).drop("_fail")
    counts = tagged.agg(*[F.count_if(F.col("_fail") == name).alias(f"s{i}")
                          for i, (name, _) in enumerate(steps)])
    report = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("name"),
                 F.col(f"s{i}").cast("long").alias("rows_removed"))
        for i, (name, _) in enumerate(steps)])).alias("r")).select("r.*")
    return kept, report


def fill_constant(df: DataFrame, values: dict) -> DataFrame:
    """Nulls in the given columns become the given constants."""
    return df.fillna(values)


def one_row_per(df: DataFrame, key: str, order_by) -> DataFrame:
    """First row of each entity under a total order."""
    return first_per_key(df, key, order_by)
