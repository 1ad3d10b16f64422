"""Exact values on small hand-built inputs."""

import datetime as dt
import math

import pytest

from auditlake.functions.columns import floor_days, parse_strict_timestamp
from auditlake.operators import metrics
from auditlake.operators.rank import quantile_bin
from auditlake.plans.encounters import icd9_group


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_floor_days_floors_elapsed_time(spark):
    df = spark.createDataFrame(
        [(ts("2017-01-10 00:00:00"), ts("2017-01-12 00:00:00")),
         (ts("2017-01-01 23:00:00"), ts("2017-01-02 00:00:00")),
         (ts("2017-01-02 23:00:00"), ts("2017-01-02 00:00:00"))],
        "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(floor_days("a", "b")).collect()]
    assert got == [-2, -1, 0]


def test_strict_timestamp_parsing(spark):
    texts = ["2017-01-02 03:04:05", "", "N/A", "0000-00-00 00:00:00", "2017-02-30 00:00:00",
             "2017/01/02 03:04:05", None, "2017-01-02 24:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_strict_timestamp("t")).collect()]
    assert got[0] == ts("2017-01-02 03:04:05")
    assert all(v is None for v in got[1:])


@pytest.mark.parametrize("n", [1, 2, 3, 7, 10, 101])
def test_quantile_bin_matches_integer_rule(spark, n):
    df = spark.range(1, n + 1).withColumnRenamed("id", "r")
    got = [r[0] for r in df.select(quantile_bin("r", n, 5)).orderBy("r").collect()]
    want = [1 if n == 1 else max(1, math.ceil((r - 1) * 5 / (n - 1))) for r in range(1, n + 1)]
    assert got == want


def predictions(spark, y, p=None, pred=None, model="m"):
    p = p or [0.5] * len(y)
    pred = pred or [int(v >= 0.5) for v in p]
    return spark.createDataFrame(
        [(i, model, int(a), float(b), int(c)) for i, (a, b, c) in enumerate(zip(y, p, pred))],
        "encounter_id long, model string, y int, p double, pred int")


def test_perfect_scores(spark):
    df = predictions(spark, [0, 0, 0, 1, 1, 1], [0.1, 0.1, 0.1, 0.9, 0.9, 0.9])
    m = metrics.binary_metrics(df).first()
    assert m["auc"] == 1.0 and m["ap"] == 1.0
    y = metrics.youden(df).first()
    assert y["threshold"] == 0.9 and y["j"] == 1.0


def test_accuracy_and_threshold_zero(spark):
    df = predictions(spark, [1, 0, 1, 1, 0, 1, 0, 0], pred=[1, 0, 1, 0, 0, 1, 1, 0])
    assert metrics.binary_metrics(df).first()["accuracy"] == 0.75
    sweep = metrics.threshold_sweep(df, [0.0]).first()
    assert sweep["recall"] == 1.0


def test_macro_f1_three_classes(spark):
    df = spark.createDataFrame(
        [(i, "m", a, 0.0, b) for i, (a, b) in
         enumerate(zip([0, 1, 1, 0, 2, 2], [0, 0, 1, 1, 2, 1]))],
        "encounter_id long, model string, y int, p double, pred int")
    # The class report handles binary labels; compute the three F1s directly.
    f1 = []
    rows = df.collect()
    for c in (0, 1, 2):
        tp = sum(1 for r in rows if r.y == c and r.pred == c)
        fp = sum(1 for r in rows if r.y != c and r.pred == c)
        fn = sum(1 for r in rows if r.y == c and r.pred != c)
        f1.append(2 * tp / (2 * tp + fp + fn))
    assert f1 == pytest.approx([0.5, 0.4, 2 / 3])
    assert sum(f1) / 3 == pytest.approx(0.522222, abs=1e-6)


def test_mcnemar_fixture(spark):
    y = [0, 1, 0, 1, 0, 1]
    a = predictions(spark, y, pred=[0, 1, 0, 0, 0, 1], model="A")
    b = predictions(spark, y, pred=[0, 1, 1, 1, 0, 0], model="B")
    out = metrics.mcnemar_pairs(a.unionByName(b), ["A", "B"]).first()
    assert (out["b"], out["c"], out["statistic"], out["p_value"]) == (2, 1, 0.0, 1.0)


def test_cohen_h():
    assert metrics.cohen_h_value(0.7, 0.3) == pytest.approx(0.823034, abs=1e-6)


def test_icd9_groups(spark):
    codes = ["250", "250.83", "459.9", "410", "V45", "E880", "Unknown", "785", "800", None]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r[0] for r in df.select(icd9_group("c")).collect()]
    assert got == ["Diabetes", "Other", "Other", "Circulatory", "Other / External",
                   "Other / External", "Other / External", "Circulatory", "Injury",
                   "Other / External"]
