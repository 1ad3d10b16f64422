"""Quality rules: countable faults, then a hashed n-gram logistic regression.

A text is dropped outright when it has too few words or is mostly repetition.
What passes is scored by a logistic regression over hashed word and character
n-grams.  It is fitted on labelled documents, its scores are turned into
probabilities on a part it has not seen, and a fixed threshold decides.

Null and empty texts have no words and are dropped.  Repeated rows get equal
results.  With labels of one kind only, that kind is predicted throughout.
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

BITS = 11
#: Labelled documents that the regression is fitted on, at most.
MOST_LABELLED = 6000
KEEP_FROM = 0.5
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30

COUNTS = T.StructType([T.StructField(n, T.LongType()) for n in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField("score", T.DoubleType())])


def ngram_shares(data: bytes, codes: np.ndarray) -> np.ndarray:
    """Shares of hashed words and four-byte runs, ``2 * 2**BITS`` in all."""
    size = 1 << BITS
    out = np.zeros(2 * size, np.float32)
    words = (codes * np.uint64(0x9E3779B1) >> np.uint64(8)).astype(np.int64) % size
    for at, buckets in ((0, words), (size, tx.char_gram_codes(data, 4, BITS))):
        if len(buckets):
            out[at:at + size] = np.bincount(buckets, minlength=size) / len(buckets)
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, use: np.ndarray, l2: float = 1e-2, steps: int = 150):
    """Weights and intercept of an L2 logistic regression on the rows in ``use``.

    Accelerated descent on standardised columns.  ``x`` is never copied.
    """
    n = use.sum()
    mean = use.astype(x.dtype) @ x / n
    scale = np.maximum(np.sqrt(np.maximum(np.einsum("i,ij,ij->j", use.astype(x.dtype), x, x) / n - mean ** 2, 0)), 1e-4)
    mean = mean / scale
    step = 4.0 / (float((np.einsum("ij,ij->j", x, x) / len(x) / scale ** 2).sum()) + 1)
    w = v = np.zeros(x.shape[1] + 1, x.dtype)
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ (v[:-1] / scale) - mean @ v[:-1] + v[-1], -30, 30)))
        err = (use * (p - y) / n).astype(x.dtype)
        grad = np.r_[err @ x / scale - err.sum() * mean + l2 * v[:-1], err.sum()]
        w, last = v - step * grad, w
        v = w + k / (k + 3) * (w - last)
    return w[:-1] / scale, float(w[-1] - mean @ w[:-1])


def fit_calibration(raw: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw scores into probabilities (Platt)."""
    target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    spread = max(float(raw.std()), 1e-9)
    x = np.c_[raw / spread, np.ones(len(raw))]
    ab = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ ab, -30, 30)))
        hess = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        ab = ab + np.clip(np.linalg.solve(hess, x.T @ (target - p) - 1e-3 * ab), -2, 2)
    return float(ab[0] / spread), float(ab[1])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                most: int = MOST_LABELLED) -> dict:
    """The calibrated regression: weights, intercept, slope and offset."""
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def shares(texts: pd.Series) -> pd.Series:
        data = texts.map(tx.encode)
        return data.map(lambda d: ngram_shares(d, tx.word_codes(d.split())))

    def fit(batches):
        rows = pd.concat([pd.DataFrame({"doc_id": [], "label": [], "x": []}), *batches]).sort_values("doc_id")
        yield pd.DataFrame([fit_rows(rows["label"].to_numpy(float), rows.pop("x").tolist())])

    # The sample is bounded, so one task holds it; the driver gets the weights alone.
    rows = labelled_sample(docs.select("doc_id", "text"), clean_labels(labels, label), most)
    found = (rows.select("doc_id", "label", shares("text").alias("x")).repartition(1)
             .mapInPandas(fit, "w array<float>, b double, slope double, offset double").first())
    model = found.asDict() if found else fit_rows(np.zeros(0), [])
    return model | {"w": np.array(model["w"], np.float32)}


def fit_rows(y: np.ndarray, rows: list[np.ndarray]) -> dict:
    """The calibrated regression of labels ``y`` on the n-gram shares in ``rows``."""
    if len(set(y)) < 2:
        return {"w": np.zeros(2 << BITS, np.float32), "b": 0.0, "slope": 0.0,
                "offset": 20.0 if len(y) == 0 or y[0] else -20.0}
    x = np.stack(rows)
    held = np.arange(len(y)) % 4 == 0
    apart = len(set(y[held])) == 2 and len(set(y[~held])) == 2
    w, b = fit_logistic(x, y, ~held if apart else np.ones(len(y), bool))
    raw = x @ w + b
    slope, offset = fit_calibration(raw[held], y[held]) if apart else fit_calibration(raw, y)
    return {"w": w.astype(np.float32), "b": b, "slope": slope, "offset": offset}


def apply_quality_rules(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """``docs`` with the counts, ``score``, ``base_failed`` and ``kept``.

    Columns of these names that ``docs`` has already are replaced.
    """
    @F.pandas_udf(COUNTS)
    def measure(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            t = t or ""
            data = tx.encode(t)
            codes = tx.word_codes(data.split())
            raw = float(ngram_shares(data, codes) @ model["w"]) + model["b"]
            z = model["slope"] * raw + model["offset"]
            out.append((len(codes), tx.code_points_in_words(t),
                        len(data) - len(data.translate(None, b"#*$%&|<>")),
                        tx.repeated_lines(t), tx.repeated_words(codes),
                        float(1 / (1 + np.exp(-np.clip(z, -30, 30))))))
        return pd.DataFrame(out, columns=COUNTS.names)

    rows = docs.withColumn("__m", measure(F.col(text)))
    rows = rows.withColumns({n: F.col("__m")[n] for n in COUNTS.names}).drop("__m")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (rows.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= KEEP_FROM)))


ship_by_value(__name__)
