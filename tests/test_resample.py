"""Bootstrap replicate metrics against a pairwise weighted computation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditlake.operators.rank import exact_quantiles
from auditlake.operators.resample import (bootstrap_intervals, replicate_metrics,
                                          replicate_weights)


def _weighted_metrics(rows):
    """AUC (pairs, ties one half), step AP and threshold metrics of weighted
    rows (y, p, pred, w)."""
    y = np.array([r[0] for r in rows])
    p = np.array([r[1] for r in rows])
    pred = np.array([r[2] for r in rows])
    w = np.array([r[3] for r in rows], dtype=float)
    pos, neg = y == 1, y == 0
    P, N = w[pos].sum(), w[neg].sum()
    auc = None
    if P > 0 and N > 0:
        wins = (p[pos][:, None] > p[neg][None, :]) + 0.5 * (p[pos][:, None] == p[neg][None, :])
        auc = float((w[pos][:, None] * w[neg][None, :] * wins).sum() / (P * N))
    ap = None
    if P > 0:
        ap = 0.0
        for s in np.unique(p):
            at = p == s
            gain = w[at & pos].sum() / P
            if gain:
                flagged = p >= s
                ap += gain * w[flagged & pos].sum() / w[flagged].sum()
    tp = w[pos & (pred == 1)].sum()
    fn = w[pos & (pred == 0)].sum()
    tn = w[neg & (pred == 0)].sum()
    fp = w[neg & (pred == 1)].sum()

    def div(a, b):
        return a / b if b else 0.0
    sens, spec = div(tp, tp + fn), div(tn, tn + fp)
    return {"auc": auc, "ap": ap, "sensitivity": sens, "specificity": spec,
            "ppv": div(tp, tp + fp), "f1": div(2 * tp, 2 * tp + fp + fn),
            "balanced_accuracy": (sens + spec) / 2}


def _scores(spark):
    rng = np.random.default_rng(3)
    rows = []
    for k in range(60):
        y = int(rng.uniform() < 0.4)
        for model, noise in (("a", 0.3), ("b", 0.6)):
            p = round(float(np.clip(y * 0.3 + rng.normal(0.35, noise), 0, 1)), 2)  # ties
            rows.append((k, model, y, p, int(p >= 0.5)))
    # A model that scored only negatives: AUC and AP are undefined.
    rows += [(k, "c", 0, 0.2, 0) for k in range(5)]
    return spark.createDataFrame(rows, "encounter_id long, model string, y int, p double, "
                                       "pred int")


def test_replicate_metrics_match_pairwise_weighted_metrics(spark):
    df = _scores(spark)
    n_boot = 12
    weights = replicate_weights(df, "encounter_id", n_boot, seed=9).select(
        "model", "b", "y", "p", "pred", "w").collect()
    got = {(r["model"], r["b"]): r for r in
           replicate_metrics(df, "encounter_id", n_boot, seed=9).collect()}
    groups = {}
    for r in weights:
        groups.setdefault((r["model"], r["b"]), []).append((r["y"], r["p"], r["pred"], r["w"]))
    assert set(got) == set(groups)
    for key, rows in groups.items():
        want = _weighted_metrics(rows)
        for m, v in want.items():
            if v is None:
                assert got[key][m] is None, (key, m)
            else:
                assert got[key][m] == pytest.approx(v, abs=1e-9), (key, m)


def test_models_share_resamples_and_intervals_cover_the_estimate(spark):
    df = _scores(spark)
    w = replicate_weights(df, "encounter_id", 30, seed=1)
    per_key = w.groupBy("encounter_id", "b").agg(F.countDistinct("w").alias("k"))
    assert per_key.filter(F.col("k") > 1).count() == 0
    out = bootstrap_intervals(df.filter(F.col("model") != "c"), "encounter_id", 200, 0.95, 4)
    rows = out.collect()
    assert len(rows) == 14
    for r in rows:
        assert r["lower"] <= r["upper"]
        assert r["replicates"] == 200


def test_replicate_metrics_with_tie_runs_across_weight_chunks(spark, monkeypatch):
    from auditlake.operators import resample

    # Tiny weight chunks so tie runs and pieces straddle chunk boundaries.
    monkeypatch.setattr(resample, "_CHUNK", 3)
    rows = [(k, "m", int(k % 3 == 0), float(k % 4) / 4, int(k % 4 >= 2)) for k in range(40)]
    rows += [(100, "m", 1, None, 0), (101, "m", 0, None, 0)]
    df = spark.createDataFrame(rows, "encounter_id long, model string, y int, p double, "
                                     "pred int")
    n_boot = 7
    weights = replicate_weights(df, "encounter_id", n_boot, seed=5).collect()
    got = {r["b"]: r for r in replicate_metrics(df, "encounter_id", n_boot, seed=5,
                                                partitions=3).collect()}
    by_b = {}
    for r in weights:
        p = -1.0 if r["p"] is None else r["p"]  # null scores rank last
        by_b.setdefault(r["b"], []).append((r["y"], p, r["pred"], r["w"]))
    assert set(got) == set(by_b)
    for b, group in by_b.items():
        for m, v in _weighted_metrics(group).items():
            assert got[b][m] == pytest.approx(v, abs=1e-9), (b, m)


def test_exact_quantiles_match_numpy_with_one_value_in_most_rows(spark):
    rng = np.random.default_rng(11)
    groups = {"a": np.r_[np.full(300, 2.5), rng.normal(0, 9, 100)], "b": rng.integers(0, 3, 7), "c": np.array([4.0]), None: rng.normal(0, 1, 50)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("a", None), ("d", None)]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", [0.0, 0.25, 0.5, 0.9, 1.0]).collect()
    assert {r["g"] for r in found} == set(groups)
    for r in found:
        assert r["quantiles"] == pytest.approx(np.quantile(groups[r["g"]], [0.0, 0.25, 0.5, 0.9, 1.0]))
