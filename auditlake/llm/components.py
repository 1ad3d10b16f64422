"""Connected components of a graph whose edges are the rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the least of them and the node itself."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    rows = edges.join(least, "a")
    if larger_only:
        rows = rows.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        rows = rows.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return rows.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for the ends of ``edges``.

    ``edges`` has two long columns.  Large and small stars alternate: a node's larger
    neighbours move to its least neighbour, then its smaller ones do.  The rounds grow
    with the logarithm of the nodes.  Each is written to the shared folder, so a lost
    executor costs one round.
    """
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    state = None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _to_least(both, larger_only=True)
        ordered = stars.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        now = materialize(_to_least(ordered, larger_only=False), "components")
        last, state = state, now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            ends = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return ends.union(now.select("b", "b")).distinct()
