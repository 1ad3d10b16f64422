"""Order-level aggregates and the delivered-order fact table.

Every per-order aggregate is keyed on ``order_id``; the inputs are
hash-partitioned on that key once, so de-duplication, aggregation and the
joins that assemble the fact table reuse one partitioning instead of
re-shuffling for each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.columns import exact_sum, floor_days
from auditlake.operators.encode import label_encode

UNKNOWN_CATEGORY = "unknown"


def aggregate_order_lines(lines: DataFrame) -> DataFrame:
    """Per order: item value, freight, line count and freight ratio.

    Identical repeated lines count once.  Sums are exact decimal sums, so the
    totals do not depend on partitioning.
    """
    distinct = lines.repartition("order_id").dropDuplicates()
    agg = distinct.groupBy("order_id").agg(
        exact_sum("price").alias("order_value"),
        exact_sum("freight_value").alias("freight_value"),
        F.count(F.lit(1)).alias("n_items"))
    return agg.withColumn(
        "freight_ratio",
        F.when(F.col("order_value") > 0, F.col("freight_value") / F.col("order_value")))


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Per order: most frequent payment type (ties to the alphabetically
    first), total paid and the largest instalment count.

    Two aggregation levels -- (order, type) then order -- share one
    partitioning on ``order_id``.
    """
    distinct = payments.repartition("order_id").dropDuplicates()
    per_type = distinct.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("payment_value").cast("decimal(38,10)")).alias("v"),
        F.max("payment_installments").alias("inst"))
    return per_type.groupBy("order_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("payment_type")))
         .getField("payment_type").alias("payment_type"),
        F.sum("v").cast("double").alias("payment_value"),
        F.max("inst").alias("payment_installments"))


def first_per_key(df: DataFrame, key, order_by) -> DataFrame:
    """The first row of each key under a total order (``row_number() == 1``).

    Spark pushes a per-partition group limit below the shuffle for this
    pattern, so only candidate rows cross the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))


def latest_review(reviews: DataFrame) -> DataFrame:
    """One review per order: latest creation date (nulls last), then the
    smallest ``review_id``, then the lowest score."""
    distinct = reviews.select("order_id", "review_id", "review_score",
                              "review_creation_date").dropDuplicates()
    return first_per_key(distinct, "order_id", [
        F.col("review_creation_date").desc_nulls_last(),
        F.col("review_id").asc_nulls_last(),
        F.col("review_score").asc_nulls_last()])


def first_line(lines: DataFrame) -> DataFrame:
    """The first line of each order: smallest ``order_item_id``, then
    ``product_id`` and ``seller_id``."""
    return first_per_key(
        lines.select("order_id", "order_item_id", "product_id", "seller_id"),
        "order_id", [F.col("order_item_id").asc_nulls_last(),
                     F.col("product_id").asc_nulls_last(),
                     F.col("seller_id").asc_nulls_last()])


def category_english(products: DataFrame, names: DataFrame) -> DataFrame:
    """Products with an English category: translated name, else the source
    name, else ``'unknown'``.

    The translation table is a fixed vocabulary (one row per source
    category), joined without forcing a broadcast so the planner can choose
    by its measured size.
    """
    names = names.select("product_category_name",
                         "product_category_name_english").dropDuplicates(
        ["product_category_name"])
    return (products.dropDuplicates(["product_id"])
            .join(names, "product_category_name", "left")
            .withColumn("product_category_english",
                        F.coalesce("product_category_name_english",
                                   "product_category_name", F.lit(UNKNOWN_CATEGORY))))


def first_line_product(lines: DataFrame, products: DataFrame, names: DataFrame,
                       sellers: DataFrame) -> DataFrame:
    """Per order: product category, weight, photos and seller state of its
    first line; unknown products get category ``'unknown'``."""
    first = first_line(lines.dropDuplicates())
    prod = category_english(products, names).select(
        "product_id", "product_category_english", "product_weight_g", "product_photos_qty")
    sell = sellers.dropDuplicates(["seller_id"]).select("seller_id", "seller_state")
    return (first.join(prod, "product_id", "left")
                 .join(sell, "seller_id", "left")
                 .select("order_id", "product_id", "seller_id",
                         F.coalesce("product_category_english", F.lit(UNKNOWN_CATEGORY))
                          .alias("product_category_english"),
                         "product_weight_g", "product_photos_qty", "seller_state"))


def delivery_features(orders: DataFrame) -> DataFrame:
    """Floored whole-day delay, lateness, days to deliver and to approve."""
    delivered = F.col("order_delivered_customer_date")
    delay = floor_days(delivered, "order_estimated_delivery_date")
    return (orders
            .withColumn("delivery_delay_days", delay)
            .withColumn("is_late", F.when(delay.isNotNull(),
                                          F.when(delay > 0, 1).otherwise(0)).cast("int"))
            .withColumn("days_to_deliver", floor_days(delivered, "order_purchase_timestamp"))
            .withColumn("days_to_approve",
                        floor_days("order_approved_at", "order_purchase_timestamp")))


def calendar_features(df: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """Month 1-12, weekday with Monday = 0, and year."""
    return (df.withColumn("purchase_month", F.month(ts))
              .withColumn("purchase_dayofweek", F.weekday(ts))
              .withColumn("purchase_year", F.year(ts)))


MASTER_COLUMNS = [
    "order_id", "customer_id", "customer_unique_id", "order_purchase_timestamp",
    "order_delivered_customer_date", "order_estimated_delivery_date",
    "delivery_delay_days", "is_late", "days_to_deliver", "days_to_approve",
    "order_value", "freight_value", "n_items", "freight_ratio", "payment_type",
    "payment_value", "payment_installments", "review_score", "product_category_english",
    "product_weight_g", "product_photos_qty", "seller_state", "customer_state",
    "purchase_month", "purchase_dayofweek", "purchase_year"]

ENCODED = {"customer_state": "customer_state_encoded",
           "seller_state": "seller_state_encoded",
           "product_category_english": "product_category_encoded",
           "payment_type": "payment_type_encoded"}


def build_master_unencoded(staged: dict, status: str = "delivered",
                           min_value: float = 0.01) -> DataFrame:
    """Delivered orders joined to their line, payment, review, product,
    seller and customer features (before label encoding)."""
    orders = staged["shop_orders"].filter(F.col("order_status") == status)
    orders = delivery_features(orders)
    lines = staged["order_lines"]
    items = aggregate_order_lines(lines)
    pays = aggregate_payments(staged["order_payments"])
    revs = latest_review(staged["order_reviews"]).select("order_id", "review_score")
    prod = first_line_product(lines, staged["shop_products"], staged["category_names"],
                              staged["shop_sellers"]).drop("product_id", "seller_id")
    cust = staged["shop_customers"].dropDuplicates(["customer_id"]).select(
        "customer_id", "customer_unique_id", "customer_state")
    master = (orders.join(items, "order_id", "left")
                    .join(pays, "order_id", "left")
                    .join(revs, "order_id", "left")
                    .join(prod, "order_id", "left")
                    .join(cust, "customer_id", "left")
                    .filter(F.coalesce(F.col("order_value"), F.lit(0.0)) >= min_value))
    return calendar_features(master).select(*MASTER_COLUMNS)


def encode_master(master: DataFrame) -> DataFrame:
    """Add zero-based sorted-order codes (null = -1) for the categorical columns."""
    encoded = label_encode(master, ENCODED)
    return encoded.select(*MASTER_COLUMNS, *ENCODED.values())
