"""Set operations over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(frames: dict, tag: str = "source") -> DataFrame:
    """Bag union of named frames by column name, with the name in ``tag``.

    Columns a frame lacks are null in its rows.
    """
    out = None
    for name, df in frames.items():
        part = df.withColumn(tag, F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        raise ValueError("union_tagged needs at least one frame")
    return out
