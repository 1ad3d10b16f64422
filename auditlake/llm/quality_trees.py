"""Quality classifier: histogram gradient-boosted trees over text statistics.

Each document becomes a row of statistics (lengths, shares of symbols, capitals,
digits and stops, repetition).  Trees are grown on binned statistics, level by
level, and kept as flat arrays: all rows of a batch walk a tree together, one
``numpy`` step per level.

Null and empty texts have zero statistics and get a score like any other row.
Repeated rows get equal scores.  With labels of one kind only, the score is that
kind's share of the rows, smoothed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.shipping import ship_by_value
from . import text as tx
from .labels import clean_labels, labelled_sample

#: Labelled documents whose statistics the trees are grown on, at most.
MOST_LABELLED = 20_000
TREES, DEPTH, BINS, RATE, L2 = 120, 4, 64, 0.15, 1.0

_BYTE_SETS = [b"#*$%&<>", b"|", b"!", b"?", b".", b",", b"0123456789", bytes(range(65, 91)),
              bytes(range(97, 123)), b"@", b"/\\_=+~^", b"\"'`", b"()[]{}", bytes(range(128, 256))]
#: Which of these sets each byte value belongs to.
_IN_SET = np.array([[b in s for s in _BYTE_SETS] for b in range(256)], float)


def statistics(text: str | None) -> np.ndarray:
    """The statistics of one text; zeros where a share has no base."""
    text = text or ""
    data = tx.encode(text)
    words = data.split()
    n, size = max(len(words), 1), max(len(data), 1)
    codes = tx.word_codes(words)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [s for s in text.split("\n") if s.strip()]
    distinct = np.unique(codes)
    again = (codes[1:] == codes[:-1]).mean() if len(codes) > 1 else 0.0
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.array([
        np.log1p(len(words)), len(data) / n, lengths.std() if len(words) else 0.0,
        len(distinct) / n, again, tx.repeated_words(codes) / n,
        tx.repeated_lines(text) / max(len(lines), 1), len(words) / max(len(lines), 1),
        (lengths == 1).mean() if len(words) else 0.0, *(counts @ _IN_SET / size)])


def _grow(binned: np.ndarray, grad: np.ndarray, hess: np.ndarray):
    """One tree as arrays over the slots of a full binary tree.

    ``feature`` and ``cut`` send a row right when its bin lies above the cut;
    the last level holds the leaf values.
    """
    n, m = binned.shape
    feature = np.zeros(2 ** DEPTH - 1, np.int64)
    cut = np.full(2 ** DEPTH - 1, BINS, np.int64)
    node = np.zeros(n, np.int64)
    for level in range(DEPTH):
        first, width = 2 ** level - 1, 2 ** level
        at = ((node - first)[:, None] * m + np.arange(m)) * BINS + binned
        g, h = (np.bincount(at.ravel(), np.repeat(v, m), width * m * BINS)
                .reshape(width, m, BINS).cumsum(2) for v in (grad, hess))
        gt, ht = g[:, :, -1:], h[:, :, -1:]
        gain = g ** 2 / (h + L2) + (gt - g) ** 2 / (ht - h + L2) - gt ** 2 / (ht + L2)
        gain[(h < 1) | (ht - h < 1)] = 0
        best = gain.reshape(width, -1).argmax(1)
        split = gain.reshape(width, -1).max(1) > 1e-6
        feature[first:first + width] = best // BINS
        cut[first:first + width] = np.where(split, best % BINS, BINS)
        node = 2 * node + 1 + (binned[np.arange(n), feature[node]] > cut[node])
    leaf = node - (2 ** DEPTH - 1)
    g, h = (np.bincount(leaf, v, 2 ** DEPTH) for v in (grad, hess))
    return feature, cut, -RATE * g / (h + L2)


def grow_trees(x: np.ndarray, y: np.ndarray) -> dict:
    """Boosted trees on the logistic loss, flattened to ``(tree, slot)`` arrays."""
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], 1)
    base = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    z = np.full(len(y), base)
    trees = []
    for _ in range(TREES if len(set(y)) > 1 else 0):
        p = 1 / (1 + np.exp(-z))
        trees.append(_grow(binned, p - y, p * (1 - p)))
        z += _walk(binned, *(a[None] for a in trees[-1]))
    parts = [np.stack(a) for a in zip(*trees)] if trees else [np.zeros((0, 1))] * 3
    return {"edges": edges, "base": base, "trees": parts}


def _walk(binned: np.ndarray, feature: np.ndarray, cut: np.ndarray, leaf: np.ndarray):
    """The sum of all trees for each row, every tree and row one level at a time."""
    rows, trees = np.arange(len(binned))[:, None], np.arange(len(feature))[None]
    node = np.zeros((len(binned), len(feature)), np.int64)
    for _ in range(DEPTH):
        node = 2 * node + 1 + (binned[rows, feature[trees, node]] > cut[trees, node])
    return leaf[trees, node - (2 ** DEPTH - 1)].sum(1)


def predict(model: dict, x: np.ndarray) -> np.ndarray:
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(model["edges"], x.T)], 1)
    z = model["base"] + (_walk(binned, *model["trees"]) if len(model["trees"][0]) else 0.0)
    return 1 / (1 + np.exp(-np.broadcast_to(z, len(x))))


def fit_quality_trees(docs: DataFrame, labels: DataFrame, label: str = "quality",
                      most: int = MOST_LABELLED) -> dict:
    """Trees fitted on the labelled documents among ``docs``."""
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def stats(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    rows = (labelled_sample(docs.select("doc_id", "text"), clean_labels(labels, label), most)
            .select("doc_id", "label", stats("text").alias("x")).toPandas()
            .sort_values("doc_id", ignore_index=True))
    x = np.stack(rows["x"].to_numpy()) if len(rows) else statistics("")[None]
    return grow_trees(x, rows["label"].to_numpy(float) if len(rows) else np.ones(1))


def score_quality(docs: DataFrame, model: dict, text: str = "text",
                  output: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 in ``output`` (replaced if there)."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(predict(model, np.stack([statistics(t) for t in texts])))

    return docs.withColumn(output, score(F.col(text)))


ship_by_value(__name__)
