"""The fact table kept current by batches, against one built from all rows at once.  All orders are made up."""

import random
import tempfile

import pytest

from auditlake.operators.commerce import build_master_unencoded
from auditlake.sources import stage
from auditlake.sources.fact_store import FactStore

SCHEMAS = {
    "shop_orders": "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at "
                   "string, order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string",
    "order_lines": "order_id string, order_item_id long, product_id string, seller_id string, shipping_limit_date timestamp_ntz, "
                   "price double, freight_value double",
    "order_payments": "order_id string, payment_sequential long, payment_type string, payment_installments long, payment_value double",
    "order_reviews": "review_id string, order_id string, review_score long, review_creation_date timestamp_ntz",
    "shop_customers": "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string",
    "shop_products": "product_id string, product_category_name string, product_photos_qty long, product_weight_g double",
    "shop_sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "category_names": "product_category_name string, product_category_name_english string",
}
LOOKUPS = {"shop_customers": [(f"c{k}", f"p{k % 3}", "01000", "city", "SP") for k in range(6)],
           "shop_products": [("x", "brinquedos", 1, 100.0)], "shop_sellers": [("s", "01000", "city", "RJ")],
           "category_names": [("brinquedos", "toys")]}


def order(k, status="delivered", day=1):
    at = f"2018-01-{day:02d} 10:00:00"
    return (f"o{k}", f"c{k}", status, at, at, at, f"2018-01-{day + 5:02d} 10:00:00", "2018-01-09 00:00:00")


def line(k, item=1, price=10.0):
    return (f"o{k}", item, "x", "s", None, price, 1.5)


def pay(k, value=11.5):
    return (f"o{k}", 1, "voucher", 1, value)


def review(k, score, name="r"):
    return (f"{name}{k}", f"o{k}", score, None)


def tables(spark, rows):
    return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}


def all_at_once(spark, batches):
    rows = {name: [r for b in batches for r in b.get(name, [])] for name in SCHEMAS if name not in LOOKUPS}
    staged = stage.stage_shop_tables(tables(spark, rows | LOOKUPS)).tables
    return sorted(map(tuple, build_master_unencoded(staged).collect()), key=str)


def current(store):
    return sorted(map(tuple, store.facts().collect()), key=str)


BATCHES = [
    {"shop_orders": [order(0), order(1), order(2, "shipped")], "order_lines": [line(0), line(1), line(2)],
     "order_payments": [pay(0), pay(1)], "order_reviews": [review(1, 4)]},
    # A late line, a review after its order, a delivery that is reported later and a row that comes again.
    {"shop_orders": [order(3), order(1)], "order_lines": [line(0, 2, 5.0), line(3)], "order_reviews": [review(0, 2), review(9, 1)]},
    # A second, different row of an order, and one whose lines are worth nothing.
    {"shop_orders": [order(1, "canceled"), order(4)], "order_lines": [line(4, 1, 0.0)], "order_payments": []},
]


@pytest.fixture()
def store(spark):
    return lambda: FactStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/s", tables(spark, LOOKUPS), buckets=2)


def test_batches_give_the_table_built_at_once(spark, store):
    kept = store()
    for k, batch in enumerate(BATCHES):
        kept.apply(tables(spark, batch))
        assert current(kept) == all_at_once(spark, BATCHES[:k + 1])
    report = sorted(map(tuple, kept.report().collect()))
    assert report == [(1, 2, 0, 0), (2, 1, 1, 0), (3, 0, 0, 1)]

    again = FactStore(spark, kept.folder, tables(spark, LOOKUPS), buckets=2)  # a later session goes on
    again.apply(tables(spark, BATCHES[1]))
    assert current(again) == all_at_once(spark, BATCHES)
    assert sorted(map(tuple, again.report().collect()))[3] == (4, 0, 0, 0)
    versions = {r["order_id"]: r["version"] for r in again._read("facts").where("change = 'added'").collect()}
    assert versions == {"o0": 1, "o1": 1, "o3": 2}  # no order was written without a change


def test_order_and_cut_of_the_batches_do_not_matter(spark, store):
    rows = [(name, row) for b in BATCHES for name, part in b.items() for row in part]
    random.Random(4).shuffle(rows)
    kept = store()
    for part in (rows[:7], rows[7:]):
        batch = {}
        for name, row in part:
            batch.setdefault(name, []).append(row)
        kept.apply(tables(spark, batch))
    assert current(kept) == all_at_once(spark, BATCHES)


def test_records_of_other_orders_are_not_shuffled(spark, store, monkeypatch):
    kept = store()
    kept.apply(tables(spark, BATCHES[0]))
    build, given = kept._build, []
    monkeypatch.setattr(kept, "_build", lambda records: given.append(records) or build(records))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables that are too large to be sent around
    try:
        kept.apply(tables(spark, BATCHES[1]))
        plan = given[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plan
    assert {r["order_id"] for r in given[0].collect()} == {"o0", "o1", "o3", "o9"}
    assert current(kept) == all_at_once(spark, BATCHES[:2])
