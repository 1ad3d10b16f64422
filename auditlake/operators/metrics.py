"""Classification metrics over a keyed prediction table.

A prediction table has one row per (key, model) with the true label ``y``
(1 = positive), a score ``p`` and a thresholded prediction ``pred``.  Every
metric is an aggregate grouped by model (or model and slice):

* threshold metrics are conditional counts in one pass;
* ranking metrics (AUC, AP, ROC and PR curves) first reduce the rows to one
  row per (group, distinct score) with positive and negative counts, then
  take running sums in descending score order with the distributed running
  totals of :mod:`auditlake.operators.rank`.  Ties share a threshold, so AUC
  counts tied pairs as one half, exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.distributions import chi2_sf_udf
from auditlake.operators.rank import grouped_running_totals


def _div0(num, den) -> F.Column:
    """num / den, or 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(df: DataFrame, groups, y: str = "y", pred: str = "pred") -> DataFrame:
    yc, pc = F.col(y), F.col(pred)
    return df.groupBy(*groups).agg(
        F.count_if((yc == 1) & (pc == 1)).alias("tp"),
        F.count_if((yc == 0) & (pc == 0)).alias("tn"),
        F.count_if((yc == 0) & (pc == 1)).alias("fp"),
        F.count_if((yc == 1) & (pc == 0)).alias("fn"))


def threshold_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, balanced accuracy, precision, recall, specificity, NPV and
    F1 to a table of tp / tn / fp / fn; zero denominators give 0."""
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    recall = _div0(tp, tp + fn)
    spec = _div0(tn, tn + fp)
    return (counts.withColumn("accuracy", _div0(tp + tn, tp + tn + fp + fn))
                  .withColumn("balanced_accuracy", (recall + spec) / 2)
                  .withColumn("precision", _div0(tp, tp + fp))
                  .withColumn("recall", recall)
                  .withColumn("specificity", spec)
                  .withColumn("npv", _div0(tn, tn + fn))
                  .withColumn("f1", _div0(2 * tp, 2 * tp + fp + fn)))


def score_counts(df: DataFrame, groups, y: str = "y", p: str = "p",
                 weight: str | None = None) -> DataFrame:
    """One row per (group, distinct score) with positive and negative counts
    (or weights), and running counts of rows scoring at least that score."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    per = df.groupBy(*groups, F.col(p).alias("score")).agg(
        F.sum(F.when(F.col(y) == 1, w).otherwise(0.0)).alias("pos"),
        F.sum(F.when(F.col(y) == 1, 0.0).otherwise(w)).alias("neg"))
    return grouped_running_totals(per, list(groups), [F.col("score").desc()],
                                  ["pos", "neg"], ["cum_pos", "cum_neg"])


def ranking_sums() -> list[F.Column]:
    """Per-group sums from :func:`score_counts` rows that AUC and AP need.

    Both are linear in the rows once the group totals are factored out, so
    one grouped aggregate suffices and the totals never join back:
    AUC * P * N = P * N - sum(pos * cum_neg) + sum(pos * neg) / 2 and
    AP * P = sum(pos * precision at the score).
    """
    pos, neg = F.col("pos"), F.col("neg")
    cum_pos, cum_neg = F.col("cum_pos"), F.col("cum_neg")
    return [F.sum(pos).alias("P"), F.sum(neg).alias("N"),
            F.sum(pos * cum_neg).alias("_pos_cum_neg"),
            F.sum(pos * neg).alias("_pos_neg"),
            F.sum(F.when(pos > 0, pos * cum_pos / (cum_pos + cum_neg))).alias("_ap_num")]


def ranking_from_sums() -> list[F.Column]:
    """AUC and AP from the columns of :func:`ranking_sums`."""
    P, N = F.col("P"), F.col("N")
    auc = F.when((P > 0) & (N > 0),
                 (P * N - F.col("_pos_cum_neg") + 0.5 * F.col("_pos_neg")) / (P * N))
    ap = F.when(P > 0, F.coalesce(F.col("_ap_num"), F.lit(0.0)) / P)
    return [auc.alias("auc"), ap.alias("ap")]


def ranking_metrics(scores: DataFrame, groups) -> DataFrame:
    """AUC and AP per group from :func:`score_counts` output.

    AUC = P(random positive outscores random negative), ties one half; null
    when a class is absent.  AP = sum over distinct scores of (recall gain) x
    (precision at that score); null without positives.
    """
    return scores.groupBy(*groups).agg(*ranking_sums()).select(*groups, *ranking_from_sums())


def binary_metrics(df: DataFrame, groups=("model",)) -> DataFrame:
    groups = list(groups)
    base = threshold_metrics(confusion_counts(df, groups))
    ranks = ranking_metrics(score_counts(df, groups), groups)
    return base.join(ranks, groups, "left").select(
        *groups, *[F.col(c).cast("long") for c in ("tp", "tn", "fp", "fn")],
        "accuracy", "balanced_accuracy", "precision", "recall", "specificity", "npv", "f1",
        "auc", "ap")


def roc_curve(df: DataFrame, groups=("model",)) -> DataFrame:
    """One point per distinct score (threshold t: p >= t) plus a start row
    with a null threshold and fpr = tpr = 0."""
    groups = list(groups)
    scores = score_counts(df, groups)
    totals = scores.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    pts = scores.join(totals, groups).select(
        *groups, F.col("score").alias("threshold"),
        _div0(F.col("cum_neg"), F.col("N")).alias("fpr"),
        _div0(F.col("cum_pos"), F.col("P")).alias("tpr"))
    start = totals.select(*groups, F.lit(None).cast("double").alias("threshold"),
                          F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(pts)


def pr_curve(df: DataFrame, groups=("model",)) -> DataFrame:
    groups = list(groups)
    scores = score_counts(df, groups)
    totals = scores.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return scores.join(totals, groups).select(
        *groups, F.col("score").alias("threshold"),
        _div0(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
        _div0(F.col("cum_pos"), F.col("P")).alias("recall"),
        _div0(F.col("P"), F.col("P") + F.col("N")).alias("prevalence"))


def youden(df: DataFrame, groups=("model",)) -> DataFrame:
    """Threshold maximising J = tpr - fpr over the ROC points (start point
    included); ties go to the highest threshold; the start point wins when no
    J is positive.  When a class is absent, J is null and the start point stands."""
    groups = list(groups)
    roc = roc_curve(df, groups)
    scores = score_counts(df, groups)
    both = (scores.groupBy(*groups).agg((F.sum("pos") > 0) & (F.sum("neg") > 0))
            .toDF(*groups, "_both"))
    j = F.col("tpr") - F.col("fpr")
    ranked = roc.withColumn("j", j).withColumn("_rn", F.row_number().over(
        Window.partitionBy(*groups).orderBy(F.col("j").desc(),
                                            F.col("threshold").desc_nulls_first())))
    best = ranked.filter(F.col("_rn") == 1).join(both, groups)
    positive = F.col("j") > 0
    return best.select(
        *groups,
        F.when(positive & F.col("_both"), F.col("threshold")).alias("threshold"),
        F.when(positive & F.col("_both"), F.col("tpr")).otherwise(0.0).alias("tpr"),
        F.when(positive & F.col("_both"), F.col("fpr")).otherwise(0.0).alias("fpr"),
        F.when(F.col("_both"), F.when(positive, F.col("j")).otherwise(0.0)).alias("j"))


SWEEP = [round(0.30 + 0.05 * i, 2) for i in range(7)]


def threshold_sweep(df: DataFrame, thresholds=SWEEP, groups=("model",)) -> DataFrame:
    """Flagged rows, precision, recall and F1 at each threshold (p >= t), all
    thresholds counted in one pass."""
    groups = list(groups)
    aggs = [F.count_if(F.col("y") == 1).alias("_P")]
    for i, t in enumerate(thresholds):
        aggs.append(F.count_if(F.col("p") >= t).alias(f"f{i}"))
        aggs.append(F.count_if((F.col("p") >= t) & (F.col("y") == 1)).alias(f"t{i}"))
    wide = df.groupBy(*groups).agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(float(t)).alias("threshold"),
                                        F.col(f"f{i}").alias("flagged"),
                                        F.col(f"t{i}").alias("tp"))
                               for i, t in enumerate(thresholds)])).alias("s")
    long = wide.select(*groups, "_P", rows).select(*groups, "_P", "s.*")
    prec = _div0(F.col("tp"), F.col("flagged"))
    rec = _div0(F.col("tp"), F.col("_P"))
    return long.select(*groups, "threshold", F.col("flagged").cast("long"),
                       prec.alias("precision"), rec.alias("recall"),
                       _div0(2 * F.col("tp"), F.col("flagged") + F.col("_P")).alias("f1"))


def log_loss(df: DataFrame, groups=("model",), eps: float = 1e-15) -> DataFrame:
    groups = list(groups)
    p = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1 - eps))
    ce = -(F.col("y") * F.log(p) + (1 - F.col("y")) * F.log(1 - p))
    base = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.avg(ce).alias("log_loss"),
        F.avg(F.when((F.col("p") >= 0.5).cast("int") == F.col("y"), 1.0).otherwise(0.0))
        .alias("accuracy"))
    ranks = ranking_metrics(score_counts(df, groups), groups)
    return base.join(ranks, groups, "left").select(
        *groups, F.col("n").cast("long"), "log_loss", "accuracy", "auc")


def confusion_matrix(df: DataFrame, groups=("model",)) -> DataFrame:
    """Counts and row shares of the four (y, pred) cells, present even when
    empty."""
    groups = list(groups)
    c = confusion_counts(df, groups)
    cells = F.explode(F.array(*[
        F.struct(F.lit(yv).alias("y"), F.lit(pv).alias("pred"), F.col(name).alias("n"))
        for yv, pv, name in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]]))
    long = c.select(*groups, "tp", "tn", "fp", "fn", cells.alias("s")).select(
        *groups, "tp", "tn", "fp", "fn", "s.*")
    row_total = F.when(F.col("y") == 1, F.col("tp") + F.col("fn")).otherwise(
        F.col("tn") + F.col("fp"))
    return long.select(*groups, F.col("y").cast("int"), F.col("pred").cast("int"),
                       F.col("n").cast("long"), _div0(F.col("n"), row_total).alias("row_share"))


def class_report(df: DataFrame, groups=("model",)) -> DataFrame:
    """Per class seen in y or pred: precision, recall, F1 and support, plus
    'macro' and 'weighted' rows."""
    groups = list(groups)
    seen = (df.select(*groups, F.col("y").alias("c"))
              .unionByName(df.select(*groups, F.col("pred").alias("c"))).distinct())
    c = confusion_counts(df, groups)
    per = seen.join(c, groups).select(
        *groups, F.col("c").cast("string").alias("class"),
        F.when(F.col("c") == 1, F.col("tp")).otherwise(F.col("tn")).alias("hit"),
        F.when(F.col("c") == 1, F.col("tp") + F.col("fp")).otherwise(F.col("tn") + F.col("fn"))
        .alias("predicted"),
        F.when(F.col("c") == 1, F.col("tp") + F.col("fn")).otherwise(F.col("tn") + F.col("fp"))
        .alias("support"))
    per = per.select(*groups, "class", _div0(F.col("hit"), F.col("predicted")).alias("precision"),
                     _div0(F.col("hit"), F.col("support")).alias("recall"),
                     _div0(2 * F.col("hit"), F.col("predicted") + F.col("support")).alias("f1"),
                     F.col("support").cast("long"))
    avg = per.groupBy(*groups).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum("support").alias("s"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    macro = avg.select(*groups, F.lit("macro").alias("class"), F.col("mp").alias("precision"),
                       F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                       F.col("s").cast("long").alias("support"))
    weighted = avg.select(*groups, F.lit("weighted").alias("class"),
                          _div0(F.col("wp"), F.col("s")).alias("precision"),
                          _div0(F.col("wr"), F.col("s")).alias("recall"),
                          _div0(F.col("wf"), F.col("s")).alias("f1"),
                          F.col("s").cast("long").alias("support"))
    return per.unionByName(macro).unionByName(weighted)


def leaderboard(df: DataFrame) -> DataFrame:
    """Models ranked by AUC (ties by name, null AUC last) with AP, accuracy
    and F1; the window runs over one row per model."""
    m = binary_metrics(df)
    w = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("model").asc())
    return (m.select("model", "auc", "ap", "accuracy", "f1")
             .withColumn("rank", F.row_number().over(w).cast("int"))
             .withColumn("is_best", F.col("rank") == 1))


def calibration(df: DataFrame, bins: int = 10, groups=("model",)) -> DataFrame:
    """Reliability table: per score bin of equal width, the mean score against the observed rate.

    A bin holds its lower edge, the last one also a score of 1.  ``brier`` (mean squared error) and
    ``ece`` (mean gap, weighted by rows) are those of all the group's rows.
    """
    groups = list(groups)
    edge = sum(((F.col("p") >= k / bins).cast("int") for k in range(1, bins)), F.lit(0))
    rows = df.groupBy(*groups, edge.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_score"), F.avg(F.col("y").cast("double")).alias("observed_rate"),
        F.sum(F.pow(F.col("p") - F.col("y"), 2)).alias("_squares")).withColumn("gap", F.col("mean_score") - F.col("observed_rate"))
    whole = Window.partitionBy(*groups)  # at most ``bins`` rows each
    share = lambda c: F.sum(c).over(whole) / F.sum("n").over(whole)
    return rows.select(*groups, "bin", "n", "mean_score", "observed_rate", "gap", share("_squares").alias("brier"),
                       share(F.abs("gap") * F.col("n")).alias("ece"))


def site_weighted(df: DataFrame, site: str = "site", names=("log_loss", "accuracy", "auc")) -> DataFrame:
    """Each model's metrics averaged over its sites by their rows, beside the same metric over all rows.

    A site without a value counts as 0 and keeps its rows in the divisor.
    """
    long = lambda rows, keys: rows.unpivot([*keys, "n"], list(names), "metric", "value")
    sites = long(log_loss(df, ("model", site)), ["model", site]).groupBy("model", "metric").agg(
        (F.sum(F.col("n") * F.coalesce("value", F.lit(0.0))) / F.sum("n")).alias("weighted"),
        F.count(F.lit(1)).alias("sites"), F.count_if(F.col("value").isNull()).alias("sites_undefined"))
    pooled = long(log_loss(df), ["model"]).select("model", "metric", F.col("value").alias("pooled"))
    return sites.join(pooled, ["model", "metric"]).select("model", "metric", "weighted", "pooled", "sites", "sites_undefined")


def mcnemar_pairs(df: DataFrame, models: list[str], key: str = "encounter_id") -> DataFrame:
    """McNemar test for every model pair on the keys both scored.

    Rows are pivoted to one row per key with a correctness flag per model
    (one shuffle on the key); every pair's discordant counts are then
    conditional counts in a single aggregate.
    """
    correct = F.when(F.col("pred") == F.col("y"), 1).otherwise(0)
    wide = df.groupBy(key).pivot("model", models).agg(F.max(correct))
    pairs = [(a, b) for i, a in enumerate(sorted(models)) for b in sorted(models)[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(f"`{a}`").isNotNull() & F.col(f"`{b}`").isNotNull()
        aggs += [F.count_if(both).alias(f"n{i}"),
                 F.count_if(both & (F.col(f"`{a}`") == 1) & (F.col(f"`{b}`") == 0)).alias(f"b{i}"),
                 F.count_if(both & (F.col(f"`{a}`") == 0) & (F.col(f"`{b}`") == 1)).alias(f"c{i}")]
    if not pairs:
        return df.sparkSession.createDataFrame(
            [], "model_a string, model_b string, n long, b long, c long, "
                "statistic double, p_value double")
    counts = wide.agg(*aggs)
    long = counts.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"),
                 F.col(f"n{i}").alias("n"), F.col(f"b{i}").alias("b"), F.col(f"c{i}").alias("c"))
        for i, (a, b) in enumerate(pairs)])).alias("s")).select("s.*")
    bc = F.col("b") + F.col("c")
    stat = F.when(bc == 0, F.lit(0.0)).otherwise(
        F.pow(F.abs(F.col("b") - F.col("c")) - 1, 2) / bc)
    out = long.select("model_a", "model_b", F.col("n").cast("long"), F.col("b").cast("long"),
                      F.col("c").cast("long"), stat.alias("statistic"))
    return out.withColumn("p_value", F.when(F.col("b") + F.col("c") == 0, F.lit(1.0))
                          .otherwise(chi2_sf_udf("statistic", F.lit(1.0))))


def cohen_h_value(p1: float, p2: float) -> float:
    return 2 * math.asin(math.sqrt(p1)) - 2 * math.asin(math.sqrt(p2))
