"""Toxicity: one Kneser-Ney model of toxic text and one of ordinary text.

The models' expressions are five-byte runs of lower-cased letters, so an insult is
known by its stem in any inflection.  A run's likelihood is that of its first four
bytes times that of the last one after them.  Each class discounts its own counts and
fills them up from a model of both classes together, which backs off to continuation
counts.  A rare expression thereby has nearly the same likelihood in both models and
cancels out.  A text's score compares
both log-likelihoods per run.  Differences below :data:`DEAD_ZONE` count as none:
they come from a class's mix of languages and subjects, and would outweigh a few
insults in a long text.

Spark sums the counts of every labelled document in a table with a row per run, which
grows with the corpus.  Runs that tell the classes apart travel to the tasks.  If they
are too many, only the frequent runs do, and the others are joined to the texts'.  A
logistic curve, fitted on labelled documents left out of the counts, turns the
comparison into a probability.

Null and empty texts compare as equal.  Repeated rows get equal scores.  If either
label is missing, the score is the smoothed share of toxic labels.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from ..session import materialize
from .labels import attach_labels, clean_labels, fold, labelled_sample
from .quality_rules import fit_calibration
from .text import encode

RUN = 5
DISCOUNT, SHARED_WEIGHT, DEAD_ZONE = 0.75, 1.0, 1.5
#: Runs that travel to the tasks, at most; one takes 16 bytes.
SHIPPED_RUNS = 2_000_000
#: Runs that a task holds before it sums them.
TASK_RUNS = 4_000_000
#: Documents that the curve is fitted on, at most.
MOST_CALIBRATION = 6000
#: One fold in so many is left out of the counts for the curve.
CALIBRATION_FOLDS = 5

#: Capitals become small; ASCII other than letters separates words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32
                 for b in range(256))


class Ratios(NamedTuple):
    """Log-ratios of runs: sorted ``runs`` with their ``values``, and a table of further ones."""

    runs: np.ndarray
    values: np.ndarray
    others: DataFrame | None


def run_codes(text: str | None) -> np.ndarray:
    """The runs of a text as 40-bit numbers, spaces between words included."""
    data = b" ".join([b"", *encode(text).translate(_LETTERS).split(), b""])
    raw = np.frombuffer(data, np.uint8)
    n = max(len(raw) - RUN + 1, 0)
    runs = np.zeros(n, np.int64)
    for k in range(RUN):
        runs = runs << 8 | raw[k:k + n]
    return runs


def count_runs(docs: DataFrame) -> DataFrame:
    """How often each run occurs in toxic and in ordinary ``docs`` (by ``label``)."""
    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        runs, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(a) for a in (runs >> 1, n * (runs & 1), n * (1 - (runs & 1)))], names=["run", "toxic", "plain"])

    def count(batches):
        held, size = [], 0
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                held.append(run_codes(text.as_py()) << 1 | label.as_py())
                size += len(held[-1])
                if size >= TASK_RUNS:
                    yield summed(held)
                    held, size = [], 0
        if held:
            yield summed(held)

    rows = docs.select("text", "label").mapInArrow(count, "run long, toxic long, plain long")
    return rows.groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain"))


def continuations(counts: DataFrame) -> DataFrame:
    """``counts`` with the counts of each run's first four bytes, and ``next``: how likely its last byte follows them.

    That probability is shared by both classes.  It is the interpolated Kneser-Ney one: discounted
    counts, filled up by how many different bytes the run's last four stand after, among all that
    share the three between.
    """
    context, inner, ending = (F.shiftright("run", 8), F.shiftright("run", 8).bitwiseAND(0xFFFFFF),
                              F.col("run").bitwiseAND(0xFFFFFFFF))
    kinds = lambda key: F.count(F.lit(1)).over(Window.partitionBy(key))
    after = Window.partitionBy(context)
    rows = counts.withColumn("continued", kinds(ending) / kinds(inner)).withColumns({
        "toxic_context": F.sum("toxic").over(after), "plain_context": F.sum("plain").over(after), "kinds": kinds(context)})
    return rows.withColumn("next", (F.greatest(F.col("toxic") + F.col("plain") - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col("kinds")
                                    * F.col("continued")) / (F.col("toxic_context") + F.col("plain_context")))


def log_ratios(counts: DataFrame) -> Ratios:
    """For each run, the toxic log-likelihood less the ordinary one: of its first four bytes, and of its last one after them."""
    totals = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("toxic", "plain")]).first()
    total, n = max(sum(totals), 1), F.col("toxic") + F.col("plain")

    def level(own, expected):
        """A class's discounted count, filled up, against the one that both classes together let expect."""
        return F.log((F.greatest(own - DISCOUNT, F.lit(0.0)) + SHARED_WEIGHT) / (expected + SHARED_WEIGHT))

    def likelihood(c: str):
        context = F.col(f"{c}_context")
        return (level(context, (F.col("toxic_context") + F.col("plain_context")) * (totals[c] / total))
                + level(F.col(c), context * F.col("next")))

    ratio = likelihood("toxic") - likelihood("plain")
    counts = continuations(counts)
    rows = counts.select("run", n.alias("n"), (F.signum(ratio) * F.greatest(F.abs(ratio) - DEAD_ZONE, F.lit(0.0))).alias("value"))
    shipped, others = rows.where("value <> 0"), None
    if shipped.count() > SHIPPED_RUNS:
        # No more than SHIPPED_RUNS runs can have this share.  Those without a ratio go
        # along, so that no frequent run is left to the join.
        often = F.col("n") >= total / SHIPPED_RUNS
        shipped, others = rows.where(often), shipped.where(~often).select("run", "value")
    found = shipped.select("run", "value").toPandas().sort_values("run")
    return Ratios(found["run"].to_numpy(np.int64), found["value"].to_numpy(float), others)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> dict:
    """Log-ratios and curve from the labelled documents among ``docs``."""
    docs, labels = docs.select("doc_id", "text"), clean_labels(labels, label)
    left_out = fold(F.concat(F.lit("curve "), F.col("doc_id")), CALIBRATION_FOLDS) == 0
    ratios = log_ratios(materialize(count_runs(attach_labels(docs, labels.where(~left_out))), "runs"))
    rows = compare(labelled_sample(docs, labels.where(left_out), MOST_CALIBRATION), ratios)
    rows = rows.select("label", "ratio").toPandas()
    y = rows["label"].to_numpy(float)
    slope, offset = fit_calibration(rows["ratio"].to_numpy(), y) if len(set(y)) == 2 else (
        0.0, float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))))
    return {"ratios": ratios, "slope": slope, "offset": offset}


def compare(docs: DataFrame, ratios: Ratios) -> DataFrame:
    """``docs`` with the mean log-ratio of each text's runs in ``ratio``."""
    shipped = docs.sparkSession.sparkContext.broadcast((ratios.runs, ratios.values))

    def look_up(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A text's runs, their places among the shipped ones, and whether they are there."""
        codes, runs = run_codes(text), shipped.value[0]
        at = np.minimum(np.searchsorted(runs, codes), len(runs) - 1)
        return codes, at, runs[at] == codes if len(runs) else np.zeros(len(codes), bool)

    @F.pandas_udf("double")
    def ratio(texts: pd.Series) -> pd.Series:
        found = map(look_up, texts)
        return pd.Series([float(shipped.value[1][at[known]].sum() / max(len(codes), 1)) for codes, at, known in found],
                         dtype=float)

    @F.pandas_udf("runs array<long>, shares array<double>")
    def further(texts: pd.Series) -> pd.DataFrame:
        out = []
        for codes, _, known in map(look_up, texts):
            runs, n = np.unique(codes[~known], return_counts=True)
            out.append((runs, n / max(len(codes), 1)))
        return pd.DataFrame(out, columns=["runs", "shares"])

    if ratios.others is None:
        return docs.withColumn("ratio", ratio("text"))
    rows = docs.withColumn("__text", F.xxhash64("text"))
    runs = (rows.select("__text", "text").dropDuplicates(["__text"]).withColumn("f", further("text"))
            .select("__text", F.explode(F.arrays_zip("f.runs", "f.shares")).alias("r"))
            .select("__text", F.col("r.runs").alias("run"), F.col("r.shares").alias("share")))
    sums = runs.join(ratios.others, "run").groupBy("__text").agg(F.sum(F.col("share") * F.col("value")).alias("__others"))
    return (rows.join(sums, "__text", "left")
            .withColumn("ratio", ratio("text") + F.coalesce("__others", F.lit(0.0))).drop("__text", "__others"))


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with ``ratio`` and its probability ``score`` (replaced if there)."""
    z = F.greatest(F.least(F.col("ratio") * model["slope"] + model["offset"], F.lit(30.0)), F.lit(-30.0))
    return compare(docs, model["ratios"]).withColumn("score", 1 / (1 + F.exp(-z)))


ship_by_value(__name__)
