"""Site-partitioned and differentially private training of a linear head.

Rows carry a feature vector ``x`` (array<double>), a binary label ``y`` and a
site.  Training is full-batch gradient descent on the logistic loss:

* every step is one Spark job: each task computes, with NumPy, the partial
  gradient sums of its rows per (configuration, site) under that site's
  current weights; partials are summed per (configuration, site) on their way
  to the driver.  The rows stay in memory as arrays from step to step;
* a round runs ``local_epochs`` steps per site from the shared weights and
  then averages the site weights by sample count (federated averaging);
* private training clips each row's gradient to L2 norm ``C`` before summing
  and adds Gaussian noise of deviation ``sigma * C`` per coordinate to each
  site's sum; ``sigma`` is calibrated so the whole run meets (epsilon, delta)
  under Renyi-DP composition of the Gaussian mechanism (Mironov, 2017).

Several configurations (privacy budgets, round counts, shardings) train
together: one pass per step serves all of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.shipping import ship_by_value

#: Rows that a task turns into arrays at once.
BLOCK_ROWS = 4096
RDP_ORDERS = [1.25, 1.5, 1.75, 2, 2.5, 3, 4, 5, 6, 8, 10, 12, 16, 20, 24, 32, 48, 64, 128, 256]


def gaussian_epsilon(sigma: float, steps: int, delta: float) -> float:
    """(epsilon, delta)-DP of ``steps`` full-batch Gaussian mechanisms with
    noise multiplier ``sigma`` (sensitivity C, noise sigma*C), via RDP:
    eps(a) = steps * a / (2 sigma^2), converted with log(1/delta) / (a - 1)."""
    if sigma <= 0:
        return math.inf
    return min(steps * a / (2 * sigma * sigma) + math.log(1 / delta) / (a - 1)
               for a in RDP_ORDERS)


def calibrate_sigma(epsilon: float, delta: float, steps: int) -> float:
    """Smallest noise multiplier meeting (epsilon, delta) over ``steps``."""
    if math.isinf(epsilon):
        return 0.0
    lo, hi = 1e-3, 1e4
    for _ in range(200):
        mid = (lo + hi) / 2
        if gaussian_epsilon(mid, steps, delta) > epsilon:
            lo = mid
        else:
            hi = mid
    return hi


@dataclass
class Config:
    name: str
    site_col: str = "site"
    rounds: int = 5
    epsilon: float = math.inf
    delta: float = 1e-5
    clip: float = 1.0
    sigma: float = 0.0
    weights: dict = field(default_factory=dict)


def row_blocks(rows: DataFrame, site_cols: list[str]) -> RDD:
    """The rows as arrays of up to :data:`BLOCK_ROWS` rows, kept for all steps: features with a
    constant 1, labels, and the site of each row per column."""
    def stack(part):
        while block := list(islice(part, BLOCK_ROWS)):
            x = np.array([r["x"] for r in block], dtype=float)
            yield (np.hstack([x, np.ones((len(x), 1))]), np.array([r["y"] for r in block], dtype=float),
                   {c: np.array([r[c] for r in block], dtype=object) for c in site_cols})

    return rows.select("x", "y", *site_cols).rdd.mapPartitions(stack).persist(StorageLevel.MEMORY_AND_DISK)


def _add(one: dict, other: dict) -> dict:
    for key, (n, g) in other.items():
        held = one.get(key)
        one[key] = (n, g) if held is None else (held[0] + n, held[1] + g)
    return one


def _partials(blocks, configs) -> dict:
    """Per (config, site): row count, gradient sum (clipped for private
    configs) of the logistic loss at that site's current weights."""
    out = {}
    for xb, y, columns in blocks:
        for cfg in configs:
            sites = columns[cfg["site_col"]]
            for site in {s for s in sites if s is not None}:
                mask = sites == site
                w = np.asarray(cfg["weights"].get(str(site), cfg["weights"]["__global__"]))
                z = xb[mask] @ w
                p = 1.0 / (1.0 + np.exp(-np.clip(z, -30, 30)))
                g = (p - y[mask])[:, None] * xb[mask]
                if cfg["clip"] is not None:
                    norms = np.linalg.norm(g, axis=1)
                    g = g * np.minimum(1.0, cfg["clip"] / np.maximum(norms, 1e-12))[:, None]
                _add(out, {(cfg["name"], str(site)): (int(mask.sum()), g.sum(axis=0))})
    return out


def gradient_sums(blocks: RDD, configs: list[dict]) -> dict:
    """One distributed pass: {(config, site): (n, gradient sum vector)}."""
    return blocks.mapPartitions(lambda part: [_partials(part, configs)]).treeAggregate({}, _add, _add)


def private_gradient_sum(rows: DataFrame, weights, group: str, clip: float, sigma: float,
                         seed: int | None = None) -> DataFrame:
    """Clip each row's gradient to L2 norm ``clip``, sum per group and add
    Gaussian noise of deviation ``sigma * clip`` per coordinate.

    With ``seed`` None the noise comes from the operating system's entropy;
    a fixed seed reproduces the noise (tests only: it gives no privacy).
    """
    w = np.asarray(weights, dtype=float)
    cfg = {"name": "sum", "site_col": group, "clip": clip, "weights": {"__global__": w.tolist()}}
    blocks = row_blocks(rows, [group])
    sums = gradient_sums(blocks, [cfg])
    blocks.unpersist()
    rng = np.random.default_rng(seed)
    out = []
    for (_, site), (n, g) in sorted(sums.items()):
        noise = rng.normal(0.0, sigma * clip, size=len(g)) if sigma > 0 else np.zeros(len(g))
        for j in range(len(g)):
            out.append((site, int(n), j, float(g[j]), float(g[j] + noise[j])))
    return rows.sparkSession.createDataFrame(
        out, f"{group} string, n long, position int, clipped_sum double, noisy_sum double")


def train(rows: DataFrame, configs: list[Config], dim: int, local_epochs: int = 3,
          lr: float = 0.5, seed: int | None = None, on_round=None) -> dict:
    """Federated averaging for every configuration at once.

    Returns {config name: global weight vector}; ``on_round(round, weights,
    configs)`` is called after each round for logging.
    """
    rng = np.random.default_rng(seed)
    max_rounds = max(c.rounds for c in configs)
    glob = {c.name: np.zeros(dim + 1) for c in configs}
    for c in configs:
        steps = c.rounds * local_epochs
        c.sigma = calibrate_sigma(c.epsilon, c.delta, steps) if not math.isinf(c.epsilon) else 0.0
    blocks = row_blocks(rows, sorted({c.site_col for c in configs}))
    for rnd in range(1, max_rounds + 1):
        active = [c for c in configs if c.rounds >= rnd]
        local = {c.name: {} for c in active}
        for _ in range(local_epochs):
            payload = []
            for c in active:
                ws = {k: v.tolist() for k, v in local[c.name].items()}
                ws["__global__"] = glob[c.name].tolist()
                payload.append({"name": c.name, "site_col": c.site_col,
                                "clip": c.clip if not math.isinf(c.epsilon) else None,
                                "weights": ws})
            sums = gradient_sums(blocks, payload)
            for c in active:
                for (name, site), (n, g) in sums.items():
                    if name != c.name:
                        continue
                    if c.sigma > 0:
                        g = g + rng.normal(0.0, c.sigma * c.clip, size=len(g))
                    w = local[c.name].get(site, glob[c.name])
                    local[c.name][site] = w - lr * g / max(n, 1)
        for c in active:
            counts = {}
            for (name, site), (n, _) in sums.items():
                if name == c.name:
                    counts[site] = n
            total = sum(counts.values())
            if total:
                glob[c.name] = sum(counts[s] * local[c.name][s] for s in counts) / total
        if on_round is not None:
            on_round(rnd, glob, active)
    blocks.unpersist()
    return glob


def score_rows(rows: DataFrame, weights: dict, key: str) -> DataFrame:
    """Keyed scores of every configuration's weights: (key, model, y, p, pred)."""
    names = sorted(weights)
    wmap = F.create_map(*[x for n in names for x in
                          (F.lit(n), F.array(*[F.lit(float(v)) for v in weights[n]]))])
    exploded = rows.select(key, "x", "y", F.explode(F.array(*[F.lit(n) for n in names]))
                           .alias("model"))
    w = F.element_at(wmap, F.col("model"))
    dim = len(next(iter(weights.values()))) - 1
    z = F.aggregate(F.zip_with("x", F.slice(w, 1, dim), lambda a, b: a * b),
                    F.lit(0.0), lambda acc, v: acc + v) + F.element_at(w, dim + 1)
    p = 1 / (1 + F.exp(-z))
    return exploded.select(key, "model", F.col("y").cast("int").alias("y"), p.alias("p"),
                           (p >= 0.5).cast("int").alias("pred"))


def log_loss_by_model(scores: DataFrame) -> DataFrame:
    p = F.least(F.greatest(F.col("p"), F.lit(1e-15)), F.lit(1 - 1e-15))
    return scores.groupBy("model").agg(
        F.avg(-(F.col("y") * F.log(p) + (1 - F.col("y")) * F.log(1 - p))).alias("loss"))


ship_by_value(__name__)
