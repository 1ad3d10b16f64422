"""Categorical encodings: sorted-order label codes and one-hot indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.operators.joins import join_small
from auditlake.operators.rank import global_row_number


def dictionary(df: DataFrame, column: str, code: str = "code") -> DataFrame:
    """Distinct non-null values of ``column`` with their zero-based rank in
    sorted order.

    The values are numbered with the distributed row number, so even a
    high-cardinality column never puts its whole vocabulary into one task.
    """
    values = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return global_row_number(values, [F.col(column).asc()], "_pos").select(
        column, (F.col("_pos") - 1).cast("int").alias(code))


#: Longest vocabulary that is sent to all tasks.
BROADCAST_VALUES = 100_000


def label_encode(df: DataFrame, columns: dict) -> DataFrame:
    """Add ``columns[c]`` = code of ``c`` in sorted order; null gets -1.

    Each vocabulary is joined back through :func:`join_small`, which
    broadcasts it only after checking its size.
    """
    out = df
    for column, target in columns.items():
        vocab = dictionary(df, column, target)
        out = join_small(out, vocab, column, how="left", max_rows=BROADCAST_VALUES)
        out = out.withColumn(target, F.coalesce(F.col(target), F.lit(-1)).cast("int"))
    return out


def levels(df: DataFrame, column: str) -> Column:
    """Sorted distinct non-null values of a categorical column, as one array of texts."""
    return df.agg(F.array_sort(F.collect_set(F.col(column).cast("string")))).scalar()


def one_hot_long(df: DataFrame, key: str, columns) -> DataFrame:
    """Long-form indicators: one row per (key, column, level) for every level
    of each column; a null value gives 0 for all levels.

    Levels are the distinct non-null values of the column.  Each row is
    expanded against that array with ``explode``, so the work is
    row-local and needs no join or shuffle.
    """
    parts = []
    for c in columns:
        vocab = levels(df, c)
        value = F.col(c).cast("string")
        parts.append(
            df.select(key, value.alias("_v"),
                      F.explode(vocab).alias("level"))
              .select(key, F.lit(c).alias("column_name"), "level",
                      F.when(F.col("_v") == F.col("level"), 1).otherwise(0).cast("int")
                       .alias("indicator")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
