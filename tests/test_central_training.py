"""Central training with its stop rule, and the privacy ledger, on made-up rows."""

import math

import numpy as np
import pytest

from auditlake.operators import central, privacy


def table(spark, seed, signal, n=90):
    """Rows whose label follows the first feature in training; ``signal`` does so for validation."""
    rng = np.random.default_rng(seed)
    rows = []
    for k in range(n):
        split = ["train", "train", "validation", "test"][k % 4]
        y = int(rng.random() < 0.3)
        x = rng.normal(0, 1, 3)
        x[0] += 2 * y * (signal if split == "validation" else 1)
        rows.append((x.tolist(), y, split))
    return rows, spark.createDataFrame(rows, "x array<double>, y int, split string")


def plain_loss(rows, split, weights, sizes):
    each = [(1 / sizes[y], math.log1p(math.exp(z)) - y * z) for x, y, s in rows if s == split for z in [float(np.dot(x, weights[:-1]) + weights[-1])]]
    return sum(w * loss for w, loss in each) / sum(w for w, _ in each)


def test_training_keeps_the_best_epoch(spark):
    rows, frame = table(spark, 1, signal=1)
    fitted = central.fit_head(frame, 3, epochs=8)
    log = fitted.history.orderBy("epoch").collect()
    sizes = {c: sum(s == "train" and y == c for _, y, s in rows) for c in (0, 1)}
    best = log[fitted.best_epoch - 1]
    assert [r["epoch"] for r in log if r["is_best"]] == [fitted.best_epoch]
    assert best["val_loss"] == min(r["val_loss"] for r in log) == pytest.approx(plain_loss(rows, "validation", fitted.weights, sizes))
    assert best["train_loss"] == pytest.approx(plain_loss(rows, "train", fitted.weights, sizes))
    assert [r["learning_rate"] for r in log] == pytest.approx([0.25 * (1 + math.cos(math.pi * k / 8)) for k in range(8)])
    scores = [(float(np.dot(x, fitted.weights[:-1])), y) for x, y, s in rows if s == "validation"]
    pairs = [(a > b) + (a == b) / 2 for a, y in scores if y for b, z in scores if not z]
    assert best["val_auc"] == pytest.approx(np.mean(pairs))


def test_training_stops_when_validation_gets_worse(spark):
    _, frame = table(spark, 2, signal=-1)
    fitted = central.fit_head(frame, 3, epochs=30, patience=4)
    assert (fitted.best_epoch, fitted.history.count()) == (1, 5)


def test_the_ledger_spends_the_budget_with_the_least_noise(spark):
    def spent(q, noise, steps):
        costs = []
        for a in range(2, 65):
            if a * (a - 1) / (2 * noise ** 2) > 700:
                break  # such orders cost far more than the lower ones
            total = sum(math.comb(a, k) * (1 - q) ** (a - k) * q ** k * math.exp(k * (k - 1) / (2 * noise ** 2)) for k in range(a + 1))
            costs.append(steps * math.log(total) / (a - 1) + math.log(1e5) / (a - 1))
        return min(costs)

    sites = spark.createDataFrame([("a", 10), ("b", 33), ("c", 5000)], "site string, n long")
    rows = privacy.privacy_ledger(sites).collect()
    assert len(rows) == 150
    for r in rows:
        batches = math.ceil(r["n"] / 32)
        assert r["steps"] == 3 * batches * r["round"]
        if r["round"] in (1, 17, 50):
            assert r["epsilon"] == pytest.approx(spent(1 / batches, r["noise_multiplier"], r["steps"]))
        if r["round"] == 50:
            less = r["noise_multiplier"] - 0.1
            assert r["epsilon"] <= 8 < spent(1 / batches, less, r["steps"])
