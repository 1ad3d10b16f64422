"""Site training runs to its end, and the sweep covers every label skew."""

import math

import pytest
from pyspark.sql import functions as F

from auditlake.operators import sites as operators
from auditlake.plans import sites


def test_training_runs_all_rounds_and_skews(spark, monkeypatch):
    columns = ["uniform_shard", *sites.SKEW_SHARDS]
    table = spark.range(8).select(F.lit("train").alias("split"), *[F.lit("0").alias(c) for c in columns])
    asked = []

    def note(rows, configs, *args, **more):
        asked.append(configs)
        return {}

    monkeypatch.setattr(sites, "training_table", lambda *args, **more: table)
    monkeypatch.setattr(operators, "train", note)
    monkeypatch.setattr(sites, "_evaluate", lambda *args: table.limit(0))
    sites.site_federated_training(spark, "")
    sites.private_site_training(spark, "")
    sites.privacy_training_sweep(spark, "")
    assert [c.rounds for configs in asked[:2] for c in configs] == [50, 50]
    assert {(c.epsilon, c.rounds, c.site_col) for c in asked[2]} == {
        (e, r, c) for e in (1.0, 2.0, 4.0, 8.0, math.inf) for r in (5, 10, 20, 50) for c in columns}
    assert sorted(sites.SKEW_SHARDS.values()) == [0.1, 0.5, 1.0]


@pytest.mark.parametrize("job", ["site_federated_training", "private_site_training"])
def test_all_rounds_score_the_holdout_in_one_pass(spark, monkeypatch, job):
    # Made-up images: the first feature tells the label.
    rows = [("test" if k % 4 == 0 else "train", f"i{k}", k % 3 % 2, str(k % 2), [float(k % 3 % 2)] + [0.0] * 63)
            for k in range(40)]
    table = spark.createDataFrame(rows, "split string, image_path string, y int, uniform_shard string, x array<double>")
    evaluate, passes = sites._evaluate, []

    def count(holdout, weights):
        passes.append(len(weights))
        return evaluate(holdout, weights)

    monkeypatch.setattr(sites, "training_table", lambda *args, **more: table)
    monkeypatch.setattr(sites, "_evaluate", count)
    log = getattr(sites, job)(spark, "", rounds=3, local_epochs=1).collect()
    assert passes == [3]
    assert [r["round"] for r in log] == [1, 2, 3]
    assert all(r["holdout_auc"] is not None for r in log)
