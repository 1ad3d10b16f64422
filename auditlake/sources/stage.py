"""Staging of the raw shop tables: typed, validated, de-duplicated.

Order date columns arrive as text.  Staging parses them strictly, drops
identical repeated rows from every table, and quarantines order rows that
cannot be trusted (an unparsable purchase time, or two different rows under
one ``order_id``) together with a reason.  Nothing leaves the cluster: the
staged tables, the quarantine and the per-table report are DataFrames that
:func:`write_stage` persists as Parquet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.columns import parse_strict_timestamp
from auditlake.sources.tables import SHOP_REQUIRED, require_columns

ORDER_DATE_COLUMNS = ["order_purchase_timestamp", "order_approved_at",
                      "order_delivered_carrier_date", "order_delivered_customer_date",
                      "order_estimated_delivery_date"]

REASON_CONFLICT = "conflicting_order_id"
REASON_PURCHASE = "unparsable_purchase_time"


@dataclass
class StageResult:
    tables: dict          # name -> staged DataFrame
    quarantine: DataFrame  # raw order rows with a reason column
    report: DataFrame      # table_name, rows_read, rows_kept, rows_quarantined


def _order_reason(df: DataFrame) -> DataFrame:
    """Tag distinct raw order rows with the reason they cannot be staged."""
    per_id = Window.partitionBy("order_id")
    purchase = parse_strict_timestamp("order_purchase_timestamp")
    return df.withColumn(
        "reason",
        F.when(F.count(F.lit(1)).over(per_id) > 1, F.lit(REASON_CONFLICT))
         .when(purchase.isNull(), F.lit(REASON_PURCHASE)))


def _tag_orders(orders: DataFrame) -> DataFrame:
    """Distinct raw order rows with their multiplicity and a reason tag.

    The rows are hash-partitioned on ``order_id`` once; de-duplication and the
    conflict check both reuse that partitioning, so staging costs one shuffle.
    """
    require_columns(orders, SHOP_REQUIRED["shop_orders"], "shop_orders")
    cols = SHOP_REQUIRED["shop_orders"]
    counted = (orders.select(*cols).repartition("order_id")
               .groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")))
    return _order_reason(counted)


def stage_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged orders (one row per trusted ``order_id``) and the quarantine."""
    tagged = _tag_orders(orders)
    staged = tagged.filter(F.col("reason").isNull()).select(
        "order_id", "customer_id", "order_status",
        *[parse_strict_timestamp(c).alias(c) for c in ORDER_DATE_COLUMNS])
    quarantine = tagged.filter(F.col("reason").isNotNull()).drop("copies")
    return staged, quarantine


#: Tables whose rows are later aggregated per order: de-duplicated after
#: clustering on the order key, so the later per-order work reuses that shuffle.
ORDER_KEYED = ("order_lines", "order_payments", "order_reviews")


def distinct_rows(df: DataFrame, cluster_by: str | None = None) -> DataFrame:
    """Identical repeated rows once.

    With ``cluster_by`` the rows are hash-partitioned on that column first;
    the de-duplication needs no shuffle of its own then (equal rows share the
    key), and later grouping or joining on the key reuses the partitioning.
    """
    if cluster_by is not None:
        df = df.repartition(cluster_by)
    return df.dropDuplicates()


def _table_report(name: str, raw: DataFrame) -> DataFrame:
    counted = raw.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(
        F.count(F.lit(1)).alias("copies"))
    return counted.agg(F.sum("copies").alias("rows_read"),
                       F.count(F.lit(1)).alias("rows_kept")).select(
        F.lit(name).alias("table_name"), F.col("rows_read").cast("long"),
        F.col("rows_kept").cast("long"), F.lit(0).cast("long").alias("rows_quarantined"))


def _orders_report(orders: DataFrame) -> DataFrame:
    tagged = _tag_orders(orders)
    return tagged.agg(
        F.sum("copies").alias("rows_read"),
        F.count_if(F.col("reason").isNull()).alias("rows_kept"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_quarantined")).select(
        F.lit("shop_orders").alias("table_name"), F.col("rows_read").cast("long"),
        F.col("rows_kept").cast("long"), F.col("rows_quarantined").cast("long"))


def stage_shop_tables(tables: dict) -> StageResult:
    """Validate all eight tables, then stage them lazily."""
    for name, cols in SHOP_REQUIRED.items():
        if name not in tables:
            raise ValueError(f"missing shop table: {name}")
        require_columns(tables[name], cols, name)
    staged_orders, quarantine = stage_orders(tables["shop_orders"])
    staged = {"shop_orders": staged_orders}
    report = _orders_report(tables["shop_orders"])
    for name in SHOP_REQUIRED:
        if name != "shop_orders":
            staged[name] = distinct_rows(tables[name],
                                         "order_id" if name in ORDER_KEYED else None)
            report = report.unionByName(_table_report(name, tables[name]))
    return StageResult(staged, quarantine, report)


def write_stage(result: StageResult, folder: str) -> dict[str, str]:
    """Write staged tables, quarantine and report as Parquet under ``folder``."""
    paths = {}
    for name, df in result.tables.items():
        path = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    result.quarantine.write.mode("overwrite").parquet(f"{folder}/_quarantine")
    result.report.write.mode("overwrite").parquet(f"{folder}/_report")
    paths["_quarantine"] = f"{folder}/_quarantine"
    paths["_report"] = f"{folder}/_report"
    return paths
