"""Resampling inference: bootstrap intervals and permutation tests.

Bootstrap replicates are expressed as weights rather than copied rows: each
(replicate, key) pair draws a Poisson(1) count from a keyed hash, so all
models share the same resample of each key and every replicate is
reproducible on any cluster layout.

The scored rows are never multiplied by the replicate count.  They are
range-partitioned once on (model, descending score); inside each task the
rows' weights for all replicates form a (rows x replicates) matrix built in
NumPy, whose column-wise running sums give every replicate's confusion counts
and AUC / AP sums at once.  What crosses the network is the scored rows and
tables of (task, model, replicate) partial sums -- not rows x replicates.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.functions.shipping import ship_by_value
from auditlake.operators.metrics import _div0, ranking_from_sums, ranking_metrics, score_counts
from auditlake.session import ensure_checkpoint_dir


_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def poisson_weights(key_hash, b) -> np.ndarray:
    """Poisson(1) counts for (key hash, replicate) pairs, elementwise.

    ``key_hash`` is the 64-bit hash of (seed, key); each replicate offsets it
    by a multiple of the golden-ratio constant and a SplitMix64 finalizer
    turns that into a uniform, which inverts the Poisson(1) CDF.  Arrays
    broadcast, so a column of hashes against a row of replicates gives a
    (keys x replicates) matrix.
    """
    with np.errstate(over="ignore"):
        x = np.asarray(key_hash).astype(np.uint64) + np.asarray(b).astype(np.uint64) * _GOLDEN
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x = x ^ (x >> np.uint64(31))
    u = ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)
    return np.searchsorted(_POISSON_CDF, u, side="right").astype(np.int64)


# Poisson(1) CDF at 0..15; a uniform beyond the last value draws 16.
_POISSON_CDF = np.cumsum([math.exp(-1.0) / math.factorial(k) for k in range(16)])


def _key_hash(key: str, seed: int) -> F.Column:
    return F.xxhash64(F.lit(int(seed)), F.lit("boot"), F.col(key))


@F.pandas_udf(T.LongType())
def _poisson_weight_udf(key_hash: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(poisson_weights(key_hash.to_numpy(), b.to_numpy()))


def replicate_weights(df: DataFrame, key: str, n_boot: int, seed: int = 42) -> DataFrame:
    """Rows expanded to (replicate b, weight w) with w ~ Poisson(1) keyed on
    (seed, b, key); zero-weight rows are dropped.

    The same weights that :func:`replicate_metrics` builds inside its tasks,
    as rows -- for inspection and for checking the metrics by brute force.
    """
    exploded = df.withColumn("b", F.explode(F.sequence(F.lit(1), F.lit(n_boot))))
    return exploded.withColumn("w", _poisson_weight_udf(_key_hash(key, seed), F.col("b"))) \
        .filter(F.col("w") > 0)


def weighted_threshold_metrics(df: DataFrame, groups) -> DataFrame:
    w = F.col("w").cast("double")
    agg = df.groupBy(*groups).agg(
        F.sum(F.when((F.col("y") == 1) & (F.col("pred") == 1), w).otherwise(0.0)).alias("tp"),
        F.sum(F.when((F.col("y") == 0) & (F.col("pred") == 0), w).otherwise(0.0)).alias("tn"),
        F.sum(F.when((F.col("y") == 0) & (F.col("pred") == 1), w).otherwise(0.0)).alias("fp"),
        F.sum(F.when((F.col("y") == 1) & (F.col("pred") == 0), w).otherwise(0.0)).alias("fn"))
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    sens = _div0(tp, tp + fn)
    spec = _div0(tn, tn + fp)
    return agg.select(*groups, sens.alias("sensitivity"), spec.alias("specificity"),
                      _div0(tp, tp + fp).alias("ppv"),
                      _div0(2 * tp, 2 * tp + fp + fn).alias("f1"),
                      ((sens + spec) / 2).alias("balanced_accuracy"))


BOOT_METRICS = ["auc", "ap", "sensitivity", "specificity", "ppv", "f1", "balanced_accuracy"]


_SUMS = ["tp", "fp", "P", "N", "_pos_cum_neg", "_pos_neg", "_ap_num"]
_CHUNK = 1024  # rows per weight matrix: 1024 x 1000 replicates x 8 bytes = 8 MB
_TASK_ROWS = 100_000  # scored rows that a task holds, about


def _weight_chunks(pdf: pd.DataFrame, n_boot: int):
    """(rows, positive-weight matrix, negative-weight matrix) per chunk."""
    reps = np.arange(1, n_boot + 1, dtype=np.uint64)[None, :]
    for lo in range(0, len(pdf), _CHUNK):
        part = pdf.iloc[lo:lo + _CHUNK]
        w = poisson_weights(part["_kh"].to_numpy()[:, None], reps).astype(np.float64)
        y = (part["y"].to_numpy() == 1)[:, None]
        yield part, w * y, w * ~y


def _model_totals(n_boot: int):
    """Per (task piece, model, replicate): summed positive and negative weights."""
    def run(batches):
        acc = {}
        for pdf in batches:
            for (pid, model), part in pdf.groupby(["_pid", "model"], sort=False, dropna=False):
                tot = acc.setdefault((pid, model), [np.zeros(n_boot), np.zeros(n_boot)])
                for _, pos_w, neg_w in _weight_chunks(part, n_boot):
                    tot[0] += pos_w.sum(axis=0)
                    tot[1] += neg_w.sum(axis=0)
        b = np.arange(1, n_boot + 1, dtype=np.int32)
        for (pid, model), (pos_t, neg_t) in acc.items():
            yield pd.DataFrame({"_pid": pid, "model": model, "b": b,
                                "t_pos": pos_t, "t_neg": neg_t})
    return run


def _replicate_sums(n_boot: int):
    """Per (task piece, model): each replicate's confusion counts and AUC / AP
    sums over the piece's rows, with running sums started from the weights
    the same model has in earlier pieces."""
    def run(rows: pd.DataFrame, carry: pd.DataFrame) -> pd.DataFrame:
        cum_pos, cum_neg = np.zeros(n_boot), np.zeros(n_boot)
        if len(carry):
            idx = carry["b"].to_numpy() - 1
            cum_pos[idx] = carry["c_pos"].to_numpy()
            cum_neg[idx] = carry["c_neg"].to_numpy()
        out = {k: np.zeros(n_boot) for k in _SUMS}
        rows = rows.sort_values("p", ascending=False, na_position="last", kind="stable")
        pend = None  # (score, positive weights, negative weights) of an open tie run

        def close(run_pos, run_neg):
            nonlocal cum_pos, cum_neg
            cp = cum_pos + np.cumsum(run_pos, axis=0)
            cn = cum_neg + np.cumsum(run_neg, axis=0)
            out["_pos_cum_neg"] += (run_pos * cn).sum(axis=0)
            out["_pos_neg"] += (run_pos * run_neg).sum(axis=0)
            with np.errstate(invalid="ignore", divide="ignore"):
                prec = np.where(run_pos > 0, cp / (cp + cn), 0.0)
            out["_ap_num"] += (run_pos * prec).sum(axis=0)
            cum_pos, cum_neg = cp[-1], cn[-1]

        for part, pos_w, neg_w in _weight_chunks(rows, n_boot):
            flagged = (part["pred"].to_numpy() == 1)[:, None]
            out["tp"] += (pos_w * flagged).sum(axis=0)
            out["fp"] += (neg_w * flagged).sum(axis=0)
            out["P"] += pos_w.sum(axis=0)
            out["N"] += neg_w.sum(axis=0)
            score = part["p"].to_numpy(dtype=float)
            prev = np.r_[np.nan if pend is None else pend[0], score[:-1]]
            new_run = ~((score == prev) | (np.isnan(score) & np.isnan(prev)))
            if pend is None:
                new_run[0] = True
            starts = np.flatnonzero(new_run)
            if not len(starts):  # the whole chunk continues the open run
                pend = (pend[0], pend[1] + pos_w.sum(axis=0), pend[2] + neg_w.sum(axis=0))
                continue
            if pend is not None:
                head = starts[0]
                close((pend[1] + pos_w[:head].sum(axis=0))[None, :],
                      (pend[2] + neg_w[:head].sum(axis=0))[None, :])
            run_pos = np.add.reduceat(pos_w, starts, axis=0)
            run_neg = np.add.reduceat(neg_w, starts, axis=0)
            if len(starts) > 1:
                close(run_pos[:-1], run_neg[:-1])
            pend = (score[starts[-1]], run_pos[-1], run_neg[-1])
        if pend is not None:
            close(pend[1][None, :], pend[2][None, :])
        model = rows["model"].iloc[0] if len(rows) else None
        return pd.DataFrame({"model": model, "b": np.arange(1, n_boot + 1, dtype=np.int32),
                             **out})
    return run


def replicate_metrics(df: DataFrame, key: str, n_boot: int, seed: int = 42,
                      partitions: int | None = None) -> DataFrame:
    """Per (model, replicate): AUC, AP and the threshold metrics of ``pred``.

    1. The rows (model, key hash, y, p, pred) are range-partitioned on
       (model, descending score) -- equal scores of a model share a task --
       and written once below the shared folder, so both passes see one cut.
    2. Each task piece sums every replicate's positive and negative weights;
       a window over pieces (at most tasks x models x replicates rows) turns
       them into the running totals each piece starts from.
    3. Each piece is cogrouped with its starting totals and walked in score
       order in chunks, closing one tie run at a time; the partial sums of
       all pieces add up per (model, replicate).

    Replicates that draw no rows of a model are absent for that model.
    """
    spark = df.sparkSession
    n = int(partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), -(-df.count() // _TASK_ROWS)))
    ensure_checkpoint_dir(spark)
    rows = df.select("model", _key_hash(key, seed).alias("_kh"), F.col("y").cast("int"),
                     F.col("p").cast("double"), F.col("pred").cast("int"))
    cut = (rows.repartitionByRange(n, F.col("model").asc_nulls_first(),
                                   F.col("p").desc_nulls_last())
               .withColumn("_pid", F.spark_partition_id())
               .checkpoint(eager=True))
    totals = cut.mapInPandas(_model_totals(n_boot),
                             "_pid int, model string, b int, t_pos double, t_neg double")
    before = Window.partitionBy("model", "b").orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = totals.select("_pid", "model", "b",
                          F.coalesce(F.sum("t_pos").over(before), F.lit(0.0)).alias("c_pos"),
                          F.coalesce(F.sum("t_neg").over(before), F.lit(0.0)).alias("c_neg"))
    schema = "model string, b int, " + ", ".join(f"{c} double" for c in _SUMS)
    pieces = cut.groupBy("_pid", "model").cogroup(carry.groupBy("_pid", "model")) \
        .applyInPandas(_replicate_sums(n_boot), schema)
    groups = ["model", "b"]
    sums = pieces.groupBy(*groups).agg(*[F.sum(c).alias(c) for c in _SUMS]).filter(
        F.col("P") + F.col("N") > 0)
    tp, fp = F.col("tp"), F.col("fp")
    fn, tn = F.col("P") - tp, F.col("N") - fp
    sens, spec = _div0(tp, tp + fn), _div0(tn, tn + fp)
    return sums.select(*groups, sens.alias("sensitivity"), spec.alias("specificity"),
                       _div0(tp, tp + fp).alias("ppv"),
                       _div0(2 * tp, 2 * tp + fp + fn).alias("f1"),
                       ((sens + spec) / 2).alias("balanced_accuracy"),
                       *ranking_from_sums())


def _point(df: DataFrame) -> DataFrame:
    one = df.withColumn("w", F.lit(1)).withColumn("b", F.lit(0))
    groups = ["model", "b"]
    thr = weighted_threshold_metrics(one, groups)
    rank = ranking_metrics(score_counts(one, groups, weight="w"), groups)
    return thr.join(rank, groups, "left").drop("b")


def bootstrap_intervals(df: DataFrame, key: str = "encounter_id", n_boot: int = 1000,
                        ci: float = 0.95, seed: int = 42) -> DataFrame:
    """Point estimate and percentile interval of each metric per model.

    Replicates with an undefined metric (e.g. AUC of a one-class resample)
    are skipped for that metric.
    """
    lo, hi = (1 - ci) / 2, 1 - (1 - ci) / 2
    reps = replicate_metrics(df, key, n_boot, seed)
    long = reps.select("model", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v"))
        for m in BOOT_METRICS])).alias("s")).select("model", "s.*")
    bounds = long.filter(F.col("v").isNotNull()).groupBy("model", "metric").agg(
        F.count(F.lit(1)).alias("replicates"), F.percentile("v", [lo, hi]).alias("_q"))
    point = _point(df).select("model", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("estimate"))
        for m in BOOT_METRICS])).alias("s")).select("model", "s.*")
    return point.join(bounds, ["model", "metric"], "left").select(
        "model", "metric", "estimate", F.element_at("_q", 1).alias("lower"),
        F.element_at("_q", 2).alias("upper"), F.col("replicates").cast("long"))


def bootstrap_auc_difference(df: DataFrame, model_a: str, model_b: str,
                             key: str = "encounter_id", n_boot: int = 1000,
                             ci: float = 0.95, margin: float = 0.05,
                             seed: int = 42) -> DataFrame:
    """Paired bootstrap of AUC(a) - AUC(b) on the keys both models scored.

    ``p_value`` centres the replicate differences on their mean and counts
    those at least as far from it as the observed difference (two-sided);
    ``p_value_uncentred`` counts raw replicates at least as large in
    magnitude.  ``non_inferior`` holds when the upper bound of a - b stays
    below ``margin``.
    """
    lo, hi = (1 - ci) / 2, 1 - (1 - ci) / 2
    pair = df.filter(F.col("model").isin(model_a, model_b))
    shared = pair.groupBy(key).agg(F.count_distinct("model").alias("_m")).filter(
        F.col("_m") == 2).select(key)
    rows = pair.join(shared, key, "left_semi")
    auc = replicate_metrics(rows, key, n_boot, seed)
    wide = auc.groupBy("b").pivot("model", [model_a, model_b]).agg(F.first("auc"))
    diffs = wide.select((F.col(f"`{model_a}`") - F.col(f"`{model_b}`")).alias("d")).filter(
        F.col("d").isNotNull())
    obs_auc = ranking_metrics(score_counts(rows.withColumn("w", F.lit(1)), ["model"],
                                           weight="w"), ["model"])
    obs = obs_auc.groupBy().pivot("model", [model_a, model_b]).agg(F.first("auc")).select(
        (F.col(f"`{model_a}`") - F.col(f"`{model_b}`")).alias("observed"))
    # The observed difference is one number from the unweighted rows.
    observed = obs.first()["observed"]
    observed = float("nan") if observed is None else observed
    # Centre on the replicate mean: a window over the B replicate rows only.
    centred = diffs.withColumn("_mean", F.avg("d").over(Window.partitionBy()))
    agg = centred.agg(
        F.count(F.lit(1)).alias("replicates"), F.avg("d").alias("mean_diff"),
        F.percentile("d", [lo, hi]).alias("_q"),
        F.avg(F.when(F.abs(F.col("d") - F.col("_mean")) >= abs(observed), 1.0)
              .otherwise(0.0)).alias("p_value"),
        F.avg(F.when(F.abs(F.col("d")) >= abs(observed), 1.0).otherwise(0.0))
        .alias("p_value_uncentred"))
    return agg.select(
        F.lit(model_a).alias("model_a"), F.lit(model_b).alias("model_b"),
        F.lit(observed).alias("auc_difference"), "mean_diff",
        F.element_at("_q", 1).alias("lower"), F.element_at("_q", 2).alias("upper"),
        "p_value", "p_value_uncentred", F.col("replicates").cast("long"),
        (F.element_at("_q", 2) < margin).alias("non_inferior"))


def _hypergeometric_f1(batches):
    """Null F1 scores under label permutation, one row per (model, b).

    Shuffling labels across a model's rows leaves the number of positives
    and of flagged rows fixed; the positives landing on flagged rows are then
    hypergeometric.  Each (seed, model, b) seeds its own generator.
    """
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            rng = np.random.default_rng([int(row.seed), int(row.model_hash) & 0x7FFFFFFF,
                                         int(row.b)])
            tp = rng.hypergeometric(int(row.pos), int(row.n - row.pos), int(row.flagged))
            fp = row.flagged - tp
            fn = row.pos - tp
            den = 2 * tp + fp + fn
            out.append(0.0 if den == 0 else 2.0 * tp / den)
        yield pd.DataFrame({"model": pdf["model"], "b": pdf["b"], "null": out})


def permutation_test(df: DataFrame, n_perm: int = 500, seed: int = 42) -> DataFrame:
    """Observed F1 of ``pred`` against its label-shuffle null distribution.

    The confusion counts are one aggregate over the rows; the ``n_perm``
    null draws per model are spread over Spark tasks.  p = share of null
    scores >= observed (no +1); the null deviation is the population one.
    """
    counts = df.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("y") == 1).alias("pos"),
        F.count_if(F.col("pred") == 1).alias("flagged"),
        F.count_if((F.col("y") == 1) & (F.col("pred") == 1)).alias("tp"))
    observed = counts.select("model", _div0(2 * F.col("tp"), F.col("pos") + F.col("flagged"))
                             .alias("observed"))
    draws = (counts.withColumn("b", F.explode(F.sequence(F.lit(1), F.lit(n_perm))))
                   .withColumn("seed", F.lit(seed))
                   .withColumn("model_hash", F.xxhash64("model")))
    nulls = draws.mapInPandas(_hypergeometric_f1, "model string, b int, null double")
    agg = nulls.join(observed, "model").groupBy("model").agg(
        F.first("observed").alias("observed"), F.avg("null").alias("null_mean"),
        F.stddev_pop("null").alias("null_std"),
        F.avg(F.when(F.col("null") >= F.col("observed"), 1.0).otherwise(0.0)).alias("p_value"),
        F.count(F.lit(1)).alias("n_permutations"))
    return agg.select("model", F.lit("f1").alias("metric"), "observed", "null_mean", "null_std",
                      "p_value", F.col("n_permutations").cast("long"))


def accuracy_interval(n: int, hits: int, replicates: int, seed: int, level: float = 0.95) -> tuple[float, float]:
    """Percentile interval of the share of hits over resamples of all ``n`` rows.

    A resample's hits are a binomial draw, so ``n`` draws with replacement need no row.
    """
    shares = np.random.default_rng(seed).binomial(n, hits / n, replicates) / n
    low, high = np.percentile(shares, [50 * (1 - level), 50 * (1 + level)])
    return float(low), float(high)


def interval_comparison(df: DataFrame, baseline: str = "majority", replicates: int = 1000, seed: int = 42) -> DataFrame:
    """Models ranked by accuracy, with bootstrap intervals and whether they meet the baseline's.

    Only one row of counts per model is resampled.  Without the baseline model, ``overlaps_baseline``
    is null.
    """
    @F.pandas_udf("lower double, upper double")
    def interval(model: pd.Series, n: pd.Series, hits: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([accuracy_interval(a, b, replicates, seed + crc32(str(m).encode())) for m, a, b in zip(model, n, hits)],
                            columns=["lower", "upper"])

    counts = df.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("pred") == F.col("y")).alias("hits"))
    rows = counts.withColumn("i", interval("model", "n", "hits")).select(
        "model", "n", (F.col("hits") / F.col("n")).alias("accuracy"), "i.*")
    all_models = Window.partitionBy()  # one row per model
    own = lambda c: F.max(F.when(F.col("model") == baseline, F.col(c))).over(all_models)
    return rows.select("model", "n", "accuracy", "lower", "upper", (F.col("upper") - F.col("lower")).alias("ci_width"),
                       ((F.col("lower") <= own("upper")) & (F.col("upper") >= own("lower"))).alias("overlaps_baseline"),
                       F.row_number().over(Window.orderBy(F.col("accuracy").desc(), "model")).cast("int").alias("rank"))


ship_by_value(__name__)
