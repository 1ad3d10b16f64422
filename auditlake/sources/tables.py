"""Reading named tables and checking their columns.

A *table folder* holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Readers are lazy: Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

#: Columns each raw shop table must carry (the shop table set).
SHOP_REQUIRED = {
    "shop_orders": ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                    "order_approved_at", "order_delivered_carrier_date",
                    "order_delivered_customer_date", "order_estimated_delivery_date"],
    "order_lines": ["order_id", "order_item_id", "product_id", "seller_id",
                    "shipping_limit_date", "price", "freight_value"],
    "order_payments": ["order_id", "payment_sequential", "payment_type",
                       "payment_installments", "payment_value"],
    "order_reviews": ["review_id", "order_id", "review_score", "review_creation_date"],
    "shop_customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                       "customer_city", "customer_state"],
    "shop_products": ["product_id", "product_category_name", "product_photos_qty",
                      "product_weight_g"],
    "shop_sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "category_names": ["product_category_name", "product_category_name_english"],
}

SHOP_TABLES = list(SHOP_REQUIRED)


class MissingColumnsError(ValueError):
    """A table lacks columns that a job needs."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def table_version(spark: SparkSession, folder: str, *names: str) -> tuple:
    """Sizes and times of the files of tables; differs once a table is rewritten."""
    found = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
        found += [(f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files]
    return tuple(found)


def try_read_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The table, or ``None`` when it cannot be read."""
    try:
        df = read_table(spark, folder, name)
        df.schema  # resolves the file listing
        return df
    except AnalysisException:
        return None


def require_columns(df: DataFrame, columns, table: str = "table") -> DataFrame:
    """Fail fast when ``df`` lacks any of ``columns``; returns ``df``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {missing}")
    return df


def read_tables(spark: SparkSession, folder: str, required: dict) -> dict[str, DataFrame]:
    """Read a table set and check every table's required columns."""
    out = {}
    for name, cols in required.items():
        out[name] = require_columns(read_table(spark, folder, name), cols, name)
    return out


def read_shop_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_tables(spark, folder, SHOP_REQUIRED)


def load_report(spark: SparkSession, folder: str, expected=None) -> DataFrame:
    """One row per expected table: present, rows, columns and null cells.

    Each present table is scanned once: a single aggregate counts rows and the
    null cells of every column together.
    """
    expected = list(expected or SHOP_TABLES)
    parts = []
    for name in expected:
        df = try_read_table(spark, folder, name)
        if df is None:
            parts.append(spark.createDataFrame(
                [(name, False, None, None, None)],
                "table_name string, present boolean, rows long, columns int, null_cells long"))
            continue
        nulls = [F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns]
        total = nulls[0] if len(nulls) == 1 else sum(nulls[1:], nulls[0])
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                            total.cast("long").alias("null_cells"))
                     .select(F.lit(name).alias("table_name"), F.lit(True).alias("present"),
                             F.col("rows").cast("long"),
                             F.lit(len(df.columns)).cast("int").alias("columns"),
                             F.col("null_cells")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
