"""Privacy spent by training on sampled batches, and the noise that keeps it within a budget.

Each step reads every image with probability ``q`` and adds Gaussian noise.  Its Rényi
divergence is known in closed form for whole orders (Mironov, Talwar and Zhang, 2019), adds up
over the steps and converts into an (epsilon, delta) guarantee.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from auditlake.functions.shipping import ship_by_value

ORDERS = np.arange(2, 65)
#: Noise multipliers are multiples of one tenth.
NOISE_STEPS = 10


def step_divergence(q: float, noise: float) -> np.ndarray:
    """Rényi divergence of one step for each of :data:`ORDERS`."""
    log_q, log_rest = math.log(q), math.log1p(-q) if q < 1 else -math.inf
    out = []
    for a in ORDERS:
        terms = [math.lgamma(a + 1) - math.lgamma(k + 1) - math.lgamma(a - k + 1) + k * log_q
                 + ((a - k) * log_rest if k < a else 0.0) + k * (k - 1) / (2 * noise * noise) for k in range(a + 1)]
        out.append(np.logaddexp.reduce(terms) / (a - 1))
    return np.array(out)


def epsilon_spent(divergence: np.ndarray, steps: int, delta: float) -> float:
    return float(np.min(steps * divergence + math.log(1 / delta) / (ORDERS - 1)))


def least_noise(q: float, steps: int, epsilon: float, delta: float) -> float:
    """The smallest noise multiplier, in tenths, that spends at most ``epsilon`` over all steps."""
    if math.log(1 / delta) / (ORDERS[-1] - 1) >= epsilon:
        raise ValueError("no noise keeps this budget")
    fits = lambda tenths: epsilon_spent(step_divergence(q, tenths / NOISE_STEPS), steps, delta) <= epsilon
    high = 1
    while not fits(high):
        high *= 2
    low = high // 2
    while high - low > 1:  # spending falls as the noise grows
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high / NOISE_STEPS


def privacy_ledger(sites: DataFrame, rounds: int = 50, epochs: int = 3, batch: int = 32, epsilon: float = 8.0,
                   delta: float = 1e-5) -> DataFrame:
    """For each site (``site``, ``n`` images): its noise, and the privacy spent after every round."""
    def ledger(parts):
        for part in parts:
            rows = []
            for site, n in zip(part["site"], part["n"]):
                batches = math.ceil(n / batch)
                noise = least_noise(1 / batches, epochs * batches * rounds, epsilon, delta)
                divergence = step_divergence(1 / batches, noise)
                rows += [(site, r, n, noise, epochs * batches * r, epsilon_spent(divergence, epochs * batches * r, delta))
                         for r in range(1, rounds + 1)]
            yield pd.DataFrame(rows, columns=["site", "round", "n", "noise_multiplier", "steps", "epsilon"])

    return sites.select("site", "n").mapInPandas(
        ledger, "site string, round int, n long, noise_multiplier double, steps long, epsilon double")


ship_by_value(__name__)
