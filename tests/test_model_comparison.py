"""Calibration, site averages and accuracy intervals on made-up scores."""

from collections import defaultdict

import numpy as np
import pytest

from auditlake.operators import metrics, resample

SCHEMA = "model string, site string, y int, p double, pred int"


def scored(n=400):
    rng = np.random.default_rng(6)
    rows = []
    for k in range(n):
        y = int(rng.random() < 0.3)
        p = [0.0, 1.0, 0.3, 0.7, round(float(rng.random()), 2)][rng.integers(0, 5)]
        rows.append(("m", f"s{k % 3}", y, p, int(p >= 0.5)))
        rows.append(("majority", f"s{k % 3}", y, 0.0, 0))
    return rows + [("m", "only positives", 1, 0.8, 1)]


def test_calibration_bins_hold_their_lower_edge(spark):
    rows = scored()
    found = {(r["model"], r["bin"]): r for r in metrics.calibration(spark.createDataFrame(rows, SCHEMA)).collect()}
    edges = [k / 10 for k in range(11)]
    for model in ("m", "majority"):
        mine, bins = [r for r in rows if r[0] == model], defaultdict(list)
        for _, _, y, p, _ in mine:
            bins[min(9, max(k for k in range(11) if p >= edges[k]))].append((p, y))
        assert {b for m, b in found if m == model} == set(bins)
        gaps = {b: np.mean([p for p, _ in v]) - np.mean([y for _, y in v]) for b, v in bins.items()}
        for b, v in bins.items():
            r = found[model, b]
            assert (r["n"], r["gap"]) == (len(v), pytest.approx(gaps[b]))
            assert r["brier"] == pytest.approx(np.mean([(p - y) ** 2 for _, _, y, p, _ in mine]))
            assert r["ece"] == pytest.approx(sum(abs(gaps[b]) * len(v) for b, v in bins.items()) / len(mine))


def test_site_averages_count_undefined_sites_as_zero(spark):
    rows = scored()
    found = {(r["model"], r["metric"]): r for r in metrics.site_weighted(spark.createDataFrame(rows, SCHEMA)).collect()}
    for metric in ("log_loss", "accuracy"):
        r = found["m", metric]
        assert (r["weighted"], r["sites"], r["sites_undefined"]) == (pytest.approx(r["pooled"]), 4, 0)
    total = 0.0
    for site in ("s0", "s1", "s2"):
        mine = [(p, y) for m, s, y, p, _ in rows if m == "m" and s == site]
        pairs = [(a > b) + (a == b) / 2 for a, y in mine if y for b, z in mine if not z]
        total += len(mine) * float(np.mean(pairs))
    r = found["m", "auc"]
    assert (r["weighted"], r["sites_undefined"]) == (pytest.approx(total / 401), 1)


def test_intervals_follow_the_binomial_law(spark):
    rows = scored() + [("better", "s0", 1, 1.0, int(k < 95)) for k in range(100)]
    found = {r["model"]: r for r in resample.interval_comparison(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[m]["rank"] for m in sorted(found, key=lambda m: (-found[m]["accuracy"], m))] == [1, 2, 3]
    rng = np.random.default_rng(0)
    for r in found.values():
        s = np.sqrt(r["accuracy"] * (1 - r["accuracy"]) / r["n"])
        want = np.percentile(rng.binomial(r["n"], r["accuracy"], 200_000), [2.5, 97.5]) / r["n"]
        assert np.abs(np.array([r["lower"], r["upper"]]) - want).max() <= 0.4 * s + 1 / r["n"]
        assert r["ci_width"] == r["upper"] - r["lower"]
    base = found["majority"]
    assert base["overlaps_baseline"] is True
    assert found["better"]["lower"] > base["upper"] and not found["better"]["overlaps_baseline"]
    alone = resample.interval_comparison(spark.createDataFrame(rows, SCHEMA).where("model <> 'majority'")).collect()
    assert {r["overlaps_baseline"] for r in alone} == {None}
