"""Shop jobs: staging, the delivered-order fact table, reports and segments.

Each public function takes ``(spark, folder)`` where ``folder`` holds the raw
shop tables, and returns a lazy DataFrame.  The fact table is built once per
session and folder and written as Parquet below the shared checkpoint folder;
reports read that file, so their plans start from a pruned columnar scan
instead of re-running the joins.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.functions.columns import exact_sum, floor_days, round_half_up
from auditlake.operators import commerce, profile, reports, rfm
from auditlake.operators.rank import exact_quantiles, running_totals
from auditlake.operators.splits import sample_n
from auditlake.session import materialize, run_folder, sized_shuffles
from auditlake.sources import files, stage
from auditlake.sources.tables import (SHOP_TABLES, load_report, read_shop_tables, read_table, table_version,
                                      require_columns)

_FACT_CACHE: dict = {}
_LOCK = threading.RLock()


def staged_tables(spark: SparkSession, folder: str) -> dict:
    """Validated, de-duplicated, typed shop tables (lazy)."""
    return stage.stage_shop_tables(read_shop_tables(spark, folder)).tables


def shop_stage_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the eight shop tables to Parquet; return the staged orders.

    Writes every staged table, the quarantined order rows (with a reason) and
    a rows read / kept / quarantined report below a fresh run folder.
    """
    result = stage.stage_shop_tables(read_shop_tables(spark, folder))
    paths = stage.write_stage(result, run_folder(spark, "shop-stage"))
    return spark.read.parquet(paths["shop_orders"])


def _shop_bytes(spark: SparkSession, folder: str) -> int:
    return sum(size for _, size, _ in table_version(spark, folder, *SHOP_TABLES))


def build_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table, write it as Parquet and return it read back.

    Writing cuts the lineage: label encoding then reads four small
    vocabularies from the file instead of recomputing the joins.
    """
    base = run_folder(spark, "shop-fact")
    with sized_shuffles(spark, _shop_bytes(spark, folder)):
        master = commerce.build_master_unencoded(staged_tables(spark, folder))
        master.write.mode("overwrite").parquet(base + "/unencoded")
    encoded = commerce.encode_master(spark.read.parquet(base + "/unencoded"))
    encoded.write.mode("overwrite").parquet(base + "/master")
    written = spark.read.parquet(base + "/master")
    orders = read_table(spark, folder, "shop_orders")
    fact_summary(written, orders).write.mode("overwrite").parquet(base + "/report")
    return written


def fact_table(spark: SparkSession, folder: str, rebuild: bool = False) -> DataFrame:
    """The fact table for ``folder``, built once per session."""
    key = (spark.sparkContext.applicationId, folder.rstrip("/"),
           table_version(spark, folder, *SHOP_TABLES))
    with _LOCK:
        if rebuild or key not in _FACT_CACHE:
            _FACT_CACHE[key] = build_fact_table(spark, folder)
        return _FACT_CACHE[key]


def fact_summary(master: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered, dropped and kept orders of a fact table, and its purchase dates."""
    delivered = orders.agg(F.count_distinct(F.when(F.col("order_status") == "delivered", F.col("order_id")))).scalar()
    kept = F.count(F.lit(1))
    return master.agg(delivered.alias("delivered_orders"), (delivered - kept).alias("dropped_orders"),
                      kept.alias("kept_orders"),
                      F.min("order_purchase_timestamp").alias("first_purchase"),
                      F.max("order_purchase_timestamp").alias("last_purchase"))


def shop_build_master(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered order with delivery, item, payment, review,
    product, seller and customer features and label codes."""
    return fact_table(spark, folder)


def shop_rfm_segments(spark: SparkSession, folder: str, reference_date=None) -> DataFrame:
    """Per person RFM values, scores and segment.

    With the default reference date the table is built once per session and
    folder and written as Parquet, since the summary, concentration and
    Pareto reports all start from it and each build takes three table-wide
    ranks.
    """
    if reference_date is not None:
        return rfm.rfm_segments(fact_table(spark, folder), reference_date)
    key = (spark.sparkContext.applicationId, folder.rstrip("/"),
           table_version(spark, folder, *SHOP_TABLES), "rfm")
    with _LOCK:
        if key not in _FACT_CACHE:
            path = run_folder(spark, "shop-rfm")
            fact = fact_table(spark, folder)
            with sized_shuffles(spark, _shop_bytes(spark, folder)):
                rfm.rfm_segments(fact).write.mode("overwrite").parquet(path)
            _FACT_CACHE[key] = spark.read.parquet(path)
        return _FACT_CACHE[key]


def shop_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.segment_summary(shop_rfm_segments(spark, folder))


def shop_segment_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.segment_concentration(shop_segment_summary(spark, folder))


def shop_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpis(fact_table(spark, folder))


def revenue_by_state(spark, folder):
    return reports.revenue_by_state(fact_table(spark, folder))


def top_categories_by_revenue(spark, folder):
    return reports.top_categories(fact_table(spark, folder))


def monthly_revenue(spark, folder):
    return reports.monthly_revenue(fact_table(spark, folder))


def delivery_by_customer_state(spark, folder):
    return reports.delivery_by_customer_state(fact_table(spark, folder))


def delivery_by_seller_state(spark, folder):
    return reports.delivery_by_seller_state(fact_table(spark, folder))


def late_categories(spark, folder):
    return reports.late_categories(fact_table(spark, folder))


def repeat_purchase_rate(spark, folder):
    return reports.repeat_purchase_rate(fact_table(spark, folder))


def top_seller_states(spark, folder):
    return reports.top_seller_states(fact_table(spark, folder))


def payment_type_breakdown(spark, folder):
    return reports.payment_type_breakdown(fact_table(spark, folder))


def delay_vs_review(spark, folder):
    return reports.delay_vs_review(fact_table(spark, folder))


def state_scorecard(spark, folder):
    return reports.state_scorecard(fact_table(spark, folder))


# ---------------------------------------------------------------- profiling

def shop_load_report(spark: SparkSession, folder: str) -> DataFrame:
    return load_report(spark, folder, SHOP_TABLES)


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shop_schema_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profile.schema_audit_tables({t: read_table(spark, folder, t) for t in SHOP_TABLES})


def shop_missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    tables = [t for t in SHOP_TABLES if t != "category_names"]
    out = _union([profile.missing_summary(read_table(spark, folder, t), t) for t in tables])
    return out.orderBy("table_name", F.col("null_pct").desc(), "column_name")


# (relation name, child table, child key, parent table, parent key)
ORPHAN_RELATIONS = [
    ("lines.order_id→orders", "order_lines", "order_id", "shop_orders", "order_id"),
    ("payments.order_id→orders", "order_payments", "order_id", "shop_orders", "order_id"),
    ("reviews.order_id→orders", "order_reviews", "order_id", "shop_orders", "order_id"),
    ("orders.customer_id→customers", "shop_orders", "customer_id", "shop_customers",
     "customer_id"),
    ("lines.product_id→products", "order_lines", "product_id", "shop_products", "product_id"),
    ("lines.seller_id→sellers", "order_lines", "seller_id", "shop_sellers", "seller_id"),
    ("products.product_category_name→category_names", "shop_products",
     "product_category_name", "category_names", "product_category_name"),
    ("orders without lines", "shop_orders", "order_id", "order_lines", "order_id"),
    ("orders without payments", "shop_orders", "order_id", "order_payments", "order_id"),
    ("orders without reviews", "shop_orders", "order_id", "order_reviews", "order_id"),
]


def shop_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_shop_tables(spark, folder)
    return _union([profile.orphan_keys(tables[c], ck, tables[p], pk, name)
                   for name, c, ck, p, pk in ORPHAN_RELATIONS])


def shop_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Impossible or implausible values in staged orders, lines and products."""
    tables = read_shop_tables(spark, folder)
    orders, _ = stage.stage_orders(tables["shop_orders"])
    orders = orders.withColumn("_delay", floor_days("order_delivered_customer_date",
                                                    "order_estimated_delivery_date"))
    lines = stage.distinct_rows(tables["order_lines"])
    products = stage.distinct_rows(tables["shop_products"])
    order_rules = {
        "approved_before_purchase": (["order_approved_at", "order_purchase_timestamp"],
                                     F.col("order_approved_at") < F.col("order_purchase_timestamp")),
        "delivered_before_approved": (["order_delivered_customer_date", "order_approved_at"],
                                      F.col("order_delivered_customer_date")
                                      < F.col("order_approved_at")),
        "delay_over_365": (["_delay"], F.col("_delay") > 365),
        "delay_under_minus_180": (["_delay"], F.col("_delay") < -180),
    }
    line_rules = {"price_not_positive": (["price"], F.col("price") <= 0)}
    product_rules = {
        "weight_over_30000": (["product_weight_g"], F.col("product_weight_g") > 30000),
        "weight_zero": (["product_weight_g"], F.col("product_weight_g") == 0),
    }
    return _union([profile.rule_counts(orders, order_rules),
                   profile.rule_counts(lines, line_rules),
                   profile.rule_counts(products, product_rules)])


# ------------------------------------------------------- per-order building blocks

def order_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    lines = require_columns(read_table(spark, folder, "order_lines"),
                            ["order_id", "price", "freight_value"], "order_lines")
    return commerce.aggregate_order_lines(lines)


def order_payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.aggregate_payments(read_table(spark, folder, "order_payments"))


def latest_review_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.latest_review(read_table(spark, folder, "order_reviews"))


def first_line_product(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.first_line_product(
        read_table(spark, folder, "order_lines"), read_table(spark, folder, "shop_products"),
        read_table(spark, folder, "category_names"), read_table(spark, folder, "shop_sellers"))


def product_weight_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing weights take the category median, then the overall median;
    known weights are never overwritten."""
    products = read_table(spark, folder, "shop_products").dropDuplicates(["product_id"])
    known = products.filter(F.col("product_weight_g").isNotNull())
    by_cat = (known.filter(F.col("product_category_name").isNotNull())
                   .groupBy("product_category_name")
                   .agg(F.median("product_weight_g").alias("_cat_median")))
    overall = known.agg(F.median("product_weight_g")).scalar()
    w = F.col("product_weight_g")
    return (products.join(by_cat, "product_category_name", "left")
                    .withColumn("_overall", overall)
                    .select("product_id", "product_category_name",
                            F.coalesce(w, "_cat_median", "_overall").alias("product_weight_g"),
                            F.when(w.isNotNull(), "observed")
                             .when(F.col("_cat_median").isNotNull(), "category")
                             .otherwise("overall").alias("filled_from")))


def customer_revenue_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Persons by spend with their share of revenue and the running share."""
    seg = shop_rfm_segments(spark, folder).select("customer_unique_id", "monetary")
    total = seg.agg(exact_sum("monetary")).scalar()
    order = [F.col("monetary").desc(), F.col("customer_unique_id").asc()]
    shares = seg.withColumn("share_pct", 100.0 * F.col("monetary") / total)
    return running_totals(shares, order, ["share_pct"], ["cum_share_pct"],
                          row_number="rank").select(
        "customer_unique_id", "rank", "monetary", "share_pct", "cum_share_pct")


def person_order_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    customers = read_table(spark, folder, "shop_customers").dropDuplicates()
    orders = read_table(spark, folder, "shop_orders").select("order_id", "customer_id")
    per_person = customers.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_id").alias("_records"))
    people = per_person.agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(F.col("_records") > 1).alias("persons_with_several"))
    records = customers.agg(F.count_distinct("customer_id")).scalar()
    per_order = (orders.groupBy("order_id").agg(F.first("customer_id").alias("customer_id"))
                 .join(customers.select("customer_id").distinct()
                       .withColumn("_hit", F.lit(True)), "customer_id", "left"))
    order_counts = per_order.agg(F.count(F.lit(1)).alias("orders"),
                                 F.count_if(F.col("_hit").isNull())
                                 .alias("orders_without_customer"))
    return people.select(
        records.cast("long").alias("customer_records"), F.col("persons").cast("long"),
        (records / F.col("persons")).cast("double").alias("records_per_person"),
        F.col("persons_with_several").cast("long"),
        order_counts.select("orders").scalar().cast("long").alias("orders"),
        order_counts.select("orders_without_customer").scalar().cast("long")
        .alias("orders_without_customer"))


TARGETS = ["review_score", "is_late"]
SPLIT_CUTOFF = "2018-01-01 00:00:00"


def time_split(master: DataFrame, cutoff: str = SPLIT_CUTOFF,
               ts: str = "order_purchase_timestamp") -> DataFrame:
    """Label rows 'train' before the cutoff and 'test' on or after it."""
    return master.withColumn(
        "split", F.when(F.col(ts) < F.lit(cutoff).cast("timestamp_ntz"), "train")
                  .otherwise("test"))


#: Columns of the fact table that tell a target's value or are only known with it.
DERIVED = {
    "review_score": [],
    "is_late": ["delivery_delay_days", "days_to_deliver", "order_delivered_customer_date"],
}


def check_features(features, target: str | None = None) -> list[str]:
    """Reject feature lists that contain a target or a column derived from ``target`` (None: from any)."""
    derived = [c for t, columns in DERIVED.items() if target in (None, t) for c in columns]
    bad = [f for f in features if f in TARGETS + derived]
    if bad:
        raise ValueError(f"features give away a target: {bad}")
    return list(features)


def shop_time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Size and target balance per time split.  The split rows are written beside it."""
    split = materialize(time_split(fact_table(spark, folder)), "shop-time-split")
    parts = []
    for t in TARGETS:
        counts = (split.filter(F.col(t).isNotNull())
                       .groupBy("split", F.col(t).cast("long").alias("value"))
                       .agg(F.count(F.lit(1)).alias("n")))
        parts.append(counts.withColumn("target", F.lit(t)))
    out = _union(parts)
    totals = out.groupBy("split", "target").agg(F.sum("n").alias("_tot"))
    return (out.join(totals, ["split", "target"])
               .select("split", "target", "value", F.col("n").cast("long"),
                       (F.col("n") / F.col("_tot")).alias("share")))


REVIEW_FEATURES = ["delivery_delay_days", "order_value", "freight_value", "freight_ratio",
                   "n_items", "product_weight_g", "product_photos_qty"]


def standard_scale(df: DataFrame, train: DataFrame, columns) -> DataFrame:
    """Z-scores with training mean and population deviation (0 becomes 1).

    The statistics are one aggregate over the training rows; the resulting
    handful of numbers is read back and applied as literals.
    """
    stats = train.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)],
                      *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(columns)]).first()
    out = df
    for i, c in enumerate(columns):
        mean = stats[f"m_{i}"]
        sd = stats[f"s_{i}"]
        sd = 1.0 if sd is None or sd == 0 else sd
        out = out.withColumn(f"{c}__z", (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd))
    return out


def shop_scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standard-scaled review-model features, long form (order, feature, z)."""
    feats = check_features(REVIEW_FEATURES, "review_score")
    rows = fact_table(spark, folder).filter(F.col("review_score").isNotNull())
    for c in feats:
        rows = rows.filter(F.col(c).isNotNull())
    rows = time_split(rows)
    scaled = standard_scale(rows, rows.filter(F.col("split") == "train"), feats)
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"),
                                         F.col(f"{c}__z").alias("z")) for c in feats]))
    return scaled.select("order_id", stack.alias("s")).select("order_id", "s.*")


def robust_scale(df: DataFrame, columns, suffix: str = "_rs") -> DataFrame:
    """(x - median) / IQR per column with interpolated quartiles; IQR 0 -> 1.

    The exact quartiles of all columns come from one sorted pass; the nine numbers are applied as literals.
    """
    values = df.select(*(F.col(c).cast("double").alias(c) for c in columns)).unpivot([], list(columns), "measure", "value")
    q = {r["measure"]: r["quantiles"] for r in exact_quantiles(values, ["measure"], "value", [0.25, 0.5, 0.75]).collect()}
    out = df
    for c in columns:
        q1, med, q3 = q.get(c) or (None, None, None)
        iqr = None if q1 is None else q3 - q1
        scale = 1.0 if not iqr else iqr
        out = out.withColumn(f"{c}{suffix}",
                             (F.col(c).cast("double") - F.lit(med)) / F.lit(scale))
    return out


def rfm_robust_scaled(spark: SparkSession, folder: str) -> DataFrame:
    seg = shop_rfm_segments(spark, folder)
    return robust_scale(seg, ["recency", "frequency", "monetary"]).select(
        "customer_unique_id", "recency_rs", "frequency_rs", "monetary_rs")


def distinct_persons_by_state_approx(spark: SparkSession, folder: str,
                                     rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct persons per customer state.

    One pass with a fixed-size sketch per state, mergeable across partitions;
    ``rsd`` 0.01 keeps estimates well inside 5% of the exact count.
    """
    orders = read_table(spark, folder, "shop_orders").select("customer_id")
    customers = read_table(spark, folder, "shop_customers").dropDuplicates(["customer_id"])
    joined = orders.join(customers.select("customer_id", "customer_unique_id",
                                          "customer_state"), "customer_id", "inner")
    return joined.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("long").alias("persons"))


def delay_review_spearman(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman correlation of delivery delay and review score, with p-value."""
    from auditlake.operators.stats import spearman
    return spearman(fact_table(spark, folder), "delivery_delay_days", "review_score")


# ------------------------------------------------------------ files and samples

ORDER_DATE_COLUMNS = ["order_purchase_timestamp", "order_approved_at",
                      "order_delivered_carrier_date", "order_delivered_customer_date",
                      "order_estimated_delivery_date"]


def shop_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw orders as CSV and read them back as a CSV consumer sees
    them: the usual missing-value texts are null and the order dates are
    parsed strictly into timestamps (an unparseable date is null)."""
    orders = read_table(spark, folder, "shop_orders")
    path = files.save_table(orders, run_folder(spark, "orders-csv"))
    schema = T.StructType([T.StructField(f.name, T.TimestampNTZType())
                           if f.name in ORDER_DATE_COLUMNS else f
                           for f in orders.schema.fields])
    return files.read_csv(spark, path, schema=schema, date_cols=ORDER_DATE_COLUMNS)


def shop_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop table: present, rows, columns and the required columns it
    lacks; a table passes when none are missing."""
    from auditlake.sources.tables import SHOP_REQUIRED, try_read_table

    tables = {t: try_read_table(spark, folder, t) for t in SHOP_TABLES}
    report = profile.schema_report(spark, tables, SHOP_REQUIRED)
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
                  F.lit(name).alias("table_name"), F.col("rows").cast("long"))
              for name, df in tables.items() if df is not None]
    if not counts:
        return report.withColumn("rows", F.lit(None).cast("long"))
    rows = counts[0]
    for c in counts[1:]:
        rows = rows.unionByName(c)
    return (report.join(rows, "table_name", "left")
                  .select("table_name", "present", "rows", "columns", "required_columns",
                          "missing_columns", "passes").orderBy("table_name"))


def top_categories_per_state(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return reports.top_categories_per_state(fact_table(spark, folder), k)


def delay_band_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_band_reviews(fact_table(spark, folder))


def fact_sample_per_review_score(spark: SparkSession, folder: str, n: int = 100,
                                 seed: int = 42) -> DataFrame:
    """A reproducible sample of exactly ``n`` delivered orders per review
    score (every order of a smaller class), for inspection and for fitting
    on balanced classes."""
    master = fact_table(spark, folder).filter(F.col("review_score").isNotNull())
    return sample_n(master, "order_id", n, ["review_score"], seed)


# DuckDB statements over the raw tables (registered under their names) that
# state what some shop jobs return; tests compare the jobs with them.
ORDER_LINE_TOTALS_SQL = """
SELECT order_id,
       SUM(price) AS order_value,
       SUM(freight_value) AS freight_value,
       COUNT(*) AS n_items,
       CASE WHEN SUM(price) > 0 THEN SUM(freight_value) / SUM(price) END AS freight_ratio
FROM (SELECT DISTINCT * FROM order_lines)
GROUP BY order_id
"""

ORDER_PAYMENT_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_payments),
per_type AS (SELECT order_id, payment_type, COUNT(*) AS n FROM d GROUP BY 1, 2),
best AS (
  SELECT order_id, payment_type FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY n DESC, payment_type) AS rn
    FROM per_type) WHERE rn = 1)
SELECT d.order_id, best.payment_type, SUM(d.payment_value) AS payment_value,
       MAX(d.payment_installments) AS payment_installments
FROM d JOIN best USING (order_id)
GROUP BY d.order_id, best.payment_type
"""

LATEST_REVIEW_PER_ORDER_SQL = """
SELECT order_id, review_id, review_score, review_creation_date FROM (
  SELECT *, ROW_NUMBER() OVER (
      PARTITION BY order_id
      ORDER BY review_creation_date DESC NULLS LAST, review_id ASC NULLS LAST,
               review_score ASC NULLS LAST) AS rn
  FROM (SELECT DISTINCT order_id, review_id, review_score, review_creation_date
        FROM order_reviews))
WHERE rn = 1
"""

PERSON_ORDER_MULTIPLICITY_SQL = """
WITH c AS (SELECT DISTINCT * FROM shop_customers),
o AS (SELECT order_id, MIN(customer_id) AS customer_id FROM shop_orders GROUP BY order_id),
per_person AS (SELECT customer_unique_id, COUNT(DISTINCT customer_id) AS k FROM c GROUP BY 1)
SELECT (SELECT COUNT(DISTINCT customer_id) FROM c) AS customer_records,
       (SELECT COUNT(*) FROM per_person) AS persons,
       (SELECT COUNT(DISTINCT customer_id) FROM c) / (SELECT COUNT(*) FROM per_person)
         AS records_per_person,
       (SELECT COUNT(*) FROM per_person WHERE k > 1) AS persons_with_several,
       (SELECT COUNT(*) FROM o) AS orders,
       (SELECT COUNT(*) FROM o WHERE customer_id NOT IN (SELECT customer_id FROM c))
         AS orders_without_customer
"""


# The delivered-order fact table as one DuckDB statement over the raw tables.
SHOP_BUILD_MASTER_SQL = r"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
ids AS (SELECT order_id FROM o GROUP BY order_id HAVING COUNT(*) = 1),
ts AS (
  SELECT o.order_id, o.customer_id, o.order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchase,
    CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS approved,
    CASE WHEN regexp_full_match(order_delivered_customer_date,
                                '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered,
    CASE WHEN regexp_full_match(order_estimated_delivery_date,
                                '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS estimated
  FROM o JOIN ids USING (order_id)),
d AS (SELECT * FROM ts WHERE purchase IS NOT NULL AND order_status = 'delivered'),
l AS (SELECT DISTINCT * FROM order_lines),
items AS (SELECT order_id, SUM(price) AS order_value, SUM(freight_value) AS freight_value,
                 COUNT(*) AS n_items FROM l GROUP BY order_id),
p AS (SELECT DISTINCT * FROM order_payments),
pt AS (SELECT order_id, payment_type, COUNT(*) AS n FROM p GROUP BY 1, 2),
ptop AS (SELECT order_id, payment_type FROM (
           SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY n DESC, payment_type) rn
           FROM pt) WHERE rn = 1),
pays AS (SELECT p.order_id, ptop.payment_type, SUM(payment_value) AS payment_value,
                MAX(payment_installments) AS payment_installments
         FROM p JOIN ptop USING (order_id) GROUP BY 1, 2),
r AS (SELECT order_id, review_score FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC
               NULLS LAST, review_id NULLS LAST, review_score NULLS LAST) rn
        FROM (SELECT DISTINCT order_id, review_id, review_score, review_creation_date
              FROM order_reviews)) WHERE rn = 1),
fl AS (SELECT order_id, product_id, seller_id FROM (
         SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY order_item_id NULLS LAST,
                product_id NULLS LAST, seller_id NULLS LAST) rn FROM l) WHERE rn = 1),
prod AS (SELECT pr.product_id,
                COALESCE(cn.product_category_name_english, pr.product_category_name, 'unknown')
                  AS product_category_english,
                pr.product_weight_g, pr.product_photos_qty
         FROM (SELECT * FROM shop_products QUALIFY ROW_NUMBER() OVER
                 (PARTITION BY product_id ORDER BY product_category_name) = 1) pr
         LEFT JOIN (SELECT DISTINCT product_category_name, product_category_name_english
                    FROM category_names) cn USING (product_category_name)),
firsts AS (SELECT fl.order_id, COALESCE(prod.product_category_english, 'unknown')
                    AS product_category_english, prod.product_weight_g,
                  prod.product_photos_qty, s.seller_state
           FROM fl LEFT JOIN prod USING (product_id)
           LEFT JOIN (SELECT DISTINCT seller_id, seller_state FROM shop_sellers) s
             USING (seller_id)),
cust AS (SELECT DISTINCT customer_id, customer_unique_id, customer_state FROM shop_customers),
m AS (
  SELECT d.order_id, d.customer_id, cust.customer_unique_id,
         d.purchase AS order_purchase_timestamp, d.delivered AS order_delivered_customer_date,
         d.estimated AS order_estimated_delivery_date,
         CAST(floor((epoch_us(d.delivered) - epoch_us(d.estimated)) / 86400000000.0) AS INTEGER)
           AS delivery_delay_days,
         CASE WHEN d.delivered IS NULL OR d.estimated IS NULL THEN NULL
              WHEN floor((epoch_us(d.delivered) - epoch_us(d.estimated)) / 86400000000.0) > 0
              THEN 1 ELSE 0 END AS is_late,
         CAST(floor((epoch_us(d.delivered) - epoch_us(d.purchase)) / 86400000000.0) AS INTEGER)
           AS days_to_deliver,
         CAST(floor((epoch_us(d.approved) - epoch_us(d.purchase)) / 86400000000.0) AS INTEGER)
           AS days_to_approve,
         items.order_value, items.freight_value, items.n_items,
         CASE WHEN items.order_value > 0 THEN items.freight_value / items.order_value END
           AS freight_ratio,
         pays.payment_type, pays.payment_value, pays.payment_installments, r.review_score,
         firsts.product_category_english, firsts.product_weight_g, firsts.product_photos_qty,
         firsts.seller_state, cust.customer_state,
         month(d.purchase) AS purchase_month, isodow(d.purchase) - 1 AS purchase_dayofweek,
         year(d.purchase) AS purchase_year
  FROM d LEFT JOIN items USING (order_id) LEFT JOIN pays USING (order_id)
  LEFT JOIN r USING (order_id) LEFT JOIN firsts USING (order_id)
  LEFT JOIN cust USING (customer_id)
  WHERE COALESCE(items.order_value, 0) >= 0.01)
SELECT *,
  CASE WHEN customer_state IS NULL THEN -1
       ELSE DENSE_RANK() OVER (ORDER BY customer_state) - 1 END AS customer_state_encoded,
  CASE WHEN seller_state IS NULL THEN -1
       ELSE DENSE_RANK() OVER (ORDER BY seller_state) - 1 END AS seller_state_encoded,
  CASE WHEN product_category_english IS NULL THEN -1
       ELSE DENSE_RANK() OVER (ORDER BY product_category_english) - 1 END
    AS product_category_encoded,
  CASE WHEN payment_type IS NULL THEN -1
       ELSE DENSE_RANK() OVER (ORDER BY payment_type) - 1 END AS payment_type_encoded
FROM m
"""


def _segment_values_sql() -> str:
    """Each segment's codes with the segment's place in the list; the last place holds."""
    return ", ".join(f"('{code}', '{name}', {place})"
                     for place, (name, codes) in enumerate(rfm.SEGMENT_CODES) for code in codes)


# RFM scores and segments in DuckDB over the fact-table statement: positions in
# (value, person) order binned with max(1, ceil((r - 1) k / (n - 1))).
SHOP_RFM_SEGMENTS_SQL = (
    "WITH master AS (" + SHOP_BUILD_MASTER_SQL + """),
per AS (SELECT customer_unique_id, MAX(order_purchase_timestamp) AS last_purchase,
               COUNT(DISTINCT order_id) AS frequency,
               CAST(SUM(CAST(order_value AS DECIMAL(38, 10))) AS DOUBLE) AS monetary
        FROM master WHERE customer_unique_id IS NOT NULL GROUP BY 1),
ref AS (SELECT MAX(order_purchase_timestamp) + INTERVAL 1 DAY AS ref
        FROM master WHERE customer_unique_id IS NOT NULL),
sc AS (SELECT per.*, CAST(floor((epoch_us(ref.ref) - epoch_us(last_purchase))
                                / 86400000000.0) AS INTEGER) AS recency,
              COUNT(*) OVER () AS n
       FROM per, ref),
rk AS (SELECT *, ROW_NUMBER() OVER (ORDER BY recency, customer_unique_id) AS rr,
              ROW_NUMBER() OVER (ORDER BY frequency, customer_unique_id) AS rf,
              ROW_NUMBER() OVER (ORDER BY COALESCE(monetary, 0), customer_unique_id) AS rm
       FROM sc),
b AS (SELECT *,
        6 - CASE WHEN n = 1 THEN 1 ELSE GREATEST(1, (5 * (rr - 1) + n - 2) // (n - 1)) END
          AS r_score,
        CASE WHEN n = 1 THEN 1 ELSE GREATEST(1, (5 * (rf - 1) + n - 2) // (n - 1)) END
          AS f_score,
        CASE WHEN n = 1 THEN 1 ELSE GREATEST(1, (5 * (rm - 1) + n - 2) // (n - 1)) END
          AS m_score
      FROM rk),
seg AS (SELECT code, arg_max(name, place) AS segment
        FROM (VALUES """ + _segment_values_sql() + """) AS v(code, name, place) GROUP BY code)
SELECT customer_unique_id, last_purchase, recency, frequency, COALESCE(monetary, 0) AS monetary,
       CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score,
       CAST(m_score AS INTEGER) AS m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR)
         AS rfm_code,
       COALESCE(seg.segment, 'Other') AS segment
FROM b LEFT JOIN seg
  ON seg.code = CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR)
""")

SHOP_SEGMENT_SUMMARY_SQL = (
    "WITH rfm AS (" + SHOP_RFM_SEGMENTS_SQL + """),
per AS (SELECT segment, COUNT(*) AS customers,
               ROUND(CAST(SUM(CAST(monetary AS DECIMAL(38, 10))) AS DOUBLE), 2) AS revenue,
               ROUND(AVG(recency), 2) AS avg_recency, ROUND(AVG(frequency), 2) AS avg_frequency,
               ROUND(AVG(monetary), 2) AS avg_monetary
        FROM rfm GROUP BY segment)
SELECT segment, customers, revenue, avg_recency, avg_frequency, avg_monetary,
       ROUND(100.0 * revenue / SUM(revenue) OVER (), 2) AS revenue_pct
FROM per
""")

TOP_CATEGORIES_PER_STATE_SQL = (
    "WITH master AS (" + SHOP_BUILD_MASTER_SQL + """),
per AS (SELECT customer_state, product_category_english,
               CAST(SUM(CAST(order_value AS DECIMAL(38, 10))) AS DOUBLE) AS rev,
               COUNT(*) AS num_orders
        FROM master
        WHERE product_category_english IS NOT NULL AND customer_state IS NOT NULL
        GROUP BY 1, 2),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_state
                                        ORDER BY rev DESC NULLS LAST,
                                                 product_category_english) AS category_rank,
                  SUM(rev) OVER (PARTITION BY customer_state) AS state_rev
           FROM per)
SELECT customer_state, CAST(category_rank AS INTEGER) AS category_rank,
       product_category_english, ROUND(rev, 2) AS total_revenue,
       CAST(num_orders AS BIGINT) AS num_orders,
       ROUND(CASE WHEN state_rev <> 0 THEN 100.0 * rev / state_rev END, 2)
         AS state_revenue_share_pct
FROM ranked WHERE category_rank <= 3
ORDER BY customer_state, category_rank
""")

DELAY_BAND_REVIEW_SCORES_SQL = (
    "WITH master AS (" + SHOP_BUILD_MASTER_SQL + """),
r AS (SELECT delivery_delay_days AS d, CAST(review_score AS DOUBLE) AS r,
             CASE WHEN delivery_delay_days < -15 THEN -15
                  WHEN delivery_delay_days > 30 THEN 30
                  ELSE delivery_delay_days END AS c
      FROM master WHERE delivery_delay_days IS NOT NULL AND review_score IS NOT NULL),
b AS (SELECT CASE WHEN c >= -15 AND c <= -7 THEN '[-15, -7]'
                  WHEN c > -7 AND c <= 0 THEN '(-7, 0]'
                  WHEN c > 0 AND c <= 7 THEN '(0, 7]'
                  WHEN c > 7 AND c <= 14 THEN '(7, 14]'
                  WHEN c > 14 AND c <= 30 THEN '(14, 30]' END AS delay_band, d, r
      FROM r)
SELECT delay_band, CAST(COUNT(*) AS BIGINT) AS n, CAST(MIN(d) AS INTEGER) AS min_delay,
       CAST(MAX(d) AS INTEGER) AS max_delay, ROUND(AVG(r), 4) AS mean_review,
       quantile_cont(r, 0.25) AS q1_review, quantile_cont(r, 0.5) AS median_review,
       quantile_cont(r, 0.75) AS q3_review
FROM b GROUP BY delay_band
""")
