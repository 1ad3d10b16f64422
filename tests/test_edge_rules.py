"""Rules at the edges: odd dates, missing classes and values, tables stored as folders."""

import pytest

from auditlake.functions.columns import parse_strict_timestamp
from auditlake.operators import metrics, stats
from auditlake.plans import shop, xray


def test_only_whole_valid_dates_parse(spark):
    texts = ["2018-02-28 23:59:59", "2018-02-28 10:59:60", "2018-02-28 10:59:59\n", "0000-01-01 00:00:00",
             "2018-02-30 00:00:00", " 2018-02-28 00:00:00", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_strict_timestamp("t").alias("d"))
    assert [r["d"] is not None for r in rows.collect()] == [True] + [False] * 6


def test_a_model_without_one_class_has_no_best_threshold(spark):
    rows = spark.createDataFrame([("a", 1, 0.2), ("a", 1, 0.9), ("b", 0, 0.1), ("b", 1, 0.8)],
                                 "model string, y int, p double")
    got = {r["model"]: r.asDict() for r in metrics.youden(rows).collect()}
    assert got["a"] == {"model": "a", "threshold": None, "tpr": 0.0, "fpr": 0.0, "j": None}
    assert got["b"]["threshold"] == 0.8 and got["b"]["j"] == 1.0


def test_every_feature_gets_a_chi_square_row(spark):
    rows = spark.createDataFrame([("x", None, 0), ("y", None, 1), ("x", None, 0)], "a string, b string, label int")
    got = {r["feature"]: r for r in stats.chi_square(rows, ["a", "b"], "label").collect()}
    assert set(got) == {"a", "b"}
    assert got["b"]["levels"] == 0 and got["b"]["statistic"] is None and got["b"]["p_value"] is None


def test_skewed_shards_keep_one_minimum():
    counts = {0: 30, 1: 10}
    sizes = [sum(q) for q in zip(*xray.dirichlet_quotas(counts, 5, 0.5, 4, 42, 1000).values())]
    assert min(sizes) >= 4 and sum(sizes) == 40
    with pytest.raises(ValueError):
        xray.dirichlet_quotas(counts, 5, 0.5, 9, 42, 5)


def test_features_that_give_away_a_target_are_rejected():
    assert shop.check_features(["order_value", "delivery_delay_days"], "review_score")
    for feature, target in (("is_late", "review_score"), ("review_score", "is_late"), ("delivery_delay_days", "is_late"),
                            ("days_to_deliver", None), ("review_score", None)):
        with pytest.raises(ValueError):
            shop.check_features(["order_value", feature], target)


def test_shards_must_hold_each_training_image_once(spark):
    split = spark.createDataFrame([("a", "train"), ("b", "train"), ("c", "test")], "image_path string, split string")
    shards = lambda rows: spark.createDataFrame(rows, "image_path string, shard int")
    assert xray.require_coverage(shards([("a", 0), ("b", 1)]), split).count() == 2
    for rows in ([("a", 0)], [("a", 0), ("b", 1), ("b", 0)], [("a", 0), ("b", 1), ("c", 1)]):
        with pytest.raises(ValueError):
            xray.require_coverage(shards(rows), split)
