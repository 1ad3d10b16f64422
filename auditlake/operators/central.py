"""Training one linear classifier on all rows, with a stop rule on the validation loss.

An epoch is one Spark job: each task sums its rows' weighted losses and gradients, Spark adds them
up, and one small vector returns.  The learning rate falls along a cosine.  Training stops when
the validation loss has not reached a new low for some epochs; the parameters of the best one count.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.shipping import ship_by_value
from auditlake.operators import metrics, sites

HISTORY = ("epoch int, learning_rate double, train_loss double, val_loss double, val_accuracy double, "
           "is_best boolean")


class FittedHead(NamedTuple):
    """``weights`` end with the constant term; ``history`` has one row per epoch."""

    weights: list[float]
    best_epoch: int
    history: DataFrame


def weighted_sums(rows: DataFrame, weights: np.ndarray, class_weights: dict[int, float]) -> dict[str, np.ndarray]:
    """Per split: the gradient, then the weighted loss, the weights, the rows and those classified rightly."""
    def add(parts):
        total = {}
        for part in parts:
            x = np.column_stack([np.stack(part["x"]), np.ones(len(part))]) if len(part) else np.zeros((0, len(weights)))
            y, z = part["y"].to_numpy(float), x @ weights
            weight = part["y"].map(class_weights).to_numpy(float)
            loss = np.logaddexp(0, z) - y * z
            gradient = x * (weight * (1 / (1 + np.exp(-z)) - y))[:, None]
            each = np.column_stack([gradient, weight * loss, weight, np.ones(len(y)), (z >= 0) == (y == 1)])
            for split in part["split"].unique():
                total[split] = total.get(split, 0.0) + each[(part["split"] == split).to_numpy()].sum(0)
        yield pd.DataFrame({"split": list(total), "sums": [v.tolist() for v in total.values()]})

    sums = (rows.select("split", "x", "y").mapInPandas(add, "split string, sums array<double>")
            .select("split", F.posexplode("sums").alias("at", "value")).groupBy("split", "at").agg(F.sum("value").alias("value")))
    out: dict[str, np.ndarray] = {}
    for r in sums.collect():  # two splits of one vector each
        out.setdefault(r["split"], np.zeros(len(weights) + 4))[r["at"]] = r["value"]
    return out


def fit_head(table: DataFrame, features: int, epochs: int = 50, patience: int = 10, rate: float = 0.5) -> FittedHead:
    """Fit on the rows of split ``train`` and stop by those of split ``validation``.

    ``table`` has features ``x``, a label ``y`` of 0 or 1 and ``split``.  Each class weighs the
    inverse of its number of training rows.  Other splits are not read.
    """
    rows = table.where(F.col("split").isin("train", "validation"))
    sizes = {r["y"]: r["count"] for r in rows.where("split = 'train'").groupBy("y").count().collect()}
    # A class that no training row has weighs as much as a single row.
    class_weights = {y: 1 / sizes.get(y, 1) for y in (0, 1)}
    weights = np.zeros(features + 1)
    sums = weighted_sums(rows, weights, class_weights)
    if set(sums) != {"train", "validation"}:
        raise ValueError("training needs both training and validation rows")
    tried, log, best = {}, [], 0
    for epoch in range(1, epochs + 1):
        now = rate * (1 + math.cos(math.pi * (epoch - 1) / epochs)) / 2
        weights = weights - now * sums["train"][:features + 1] / sums["train"][features + 2]
        sums = weighted_sums(rows, weights, class_weights)
        (loss, weight, *_), (val_loss, val_weight, n, right) = sums["train"][-4:], sums["validation"][-4:]
        log.append((epoch, now, float(loss / weight), float(val_loss / val_weight), float(right / n)))
        tried[str(epoch)] = weights.tolist()
        if not best or log[-1][3] < log[best - 1][3]:
            best = epoch
        if epoch - best >= patience:
            break
    spark = table.sparkSession
    history = spark.createDataFrame([(*row, row[0] == best) for row in log], HISTORY)
    # The areas under the curve of all epochs come from one pass over the validation rows.
    numbered = rows.where("split = 'validation'").withColumn("row", F.monotonically_increasing_id())
    areas = metrics.ranking_metrics(metrics.score_counts(sites.score_rows(numbered, tried, "row"), ["model"]), ["model"])
    history = history.join(areas.select(F.col("model").cast("int").alias("epoch"), F.col("auc").alias("val_auc")), "epoch", "left")
    return FittedHead(tried[str(best)], best, history.select(
        "epoch", "learning_rate", "train_loss", "val_loss", "val_accuracy", "val_auc", "is_best"))


ship_by_value(__name__)
