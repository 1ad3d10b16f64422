"""Error analysis and fairness audits over a prediction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.operators.metrics import (confusion_counts, ranking_metrics, score_counts,
                                         threshold_metrics, youden)
from auditlake.operators.rank import exact_quantiles


def subgroup_metrics(df: DataFrame, group: str, min_n: int = 10,
                     by=("model",)) -> DataFrame:
    """Size, prevalence, F1, recall, precision and AUC per (model, group) of
    at least ``min_n`` rows; a null group forms no group."""
    keys = list(by) + [group]
    rows = df.filter(F.col(group).isNotNull())
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                    F.avg(F.col("y").cast("double")).alias("prevalence"))
    base = threshold_metrics(confusion_counts(rows, keys))
    ranks = ranking_metrics(score_counts(rows, keys), keys)
    return (sizes.filter(F.col("n") >= min_n).join(base, keys).join(ranks, keys, "left")
                 .select(*keys, F.col("n").cast("long"), "prevalence", "f1", "recall",
                         "precision", "auc"))


def recall_disparity(sub: DataFrame, by: str = "model", threshold: float = 0.8) -> DataFrame:
    """Lowest over highest group recall per model, leaving out zero recalls."""
    agg = sub.groupBy(by).agg(
        F.count_if(F.col("recall") > 0).alias("groups_used"),
        F.count_if(F.col("recall") == 0).alias("groups_left_out"),
        F.min(F.when(F.col("recall") > 0, F.col("recall"))).alias("min_recall"),
        F.max(F.when(F.col("recall") > 0, F.col("recall"))).alias("max_recall"))
    ratio = F.when(F.col("groups_used") >= 2, F.col("min_recall") / F.col("max_recall"))
    return agg.select(by, F.col("groups_used").cast("int"),
                      F.col("groups_left_out").cast("int"), "min_recall", "max_recall",
                      ratio.alias("ratio"),
                      F.coalesce(ratio < threshold, F.lit(False)).alias("flagged"))


def site_equity(df: DataFrame, site: str = "site", min_n: int = 5,
                spread: float = 0.10) -> DataFrame:
    """Per (model, site): AUC, sensitivity and specificity at the model-wide
    Youden threshold; flags an AUC spread above ``spread``."""
    thr = youden(df).select("model", F.col("threshold"))
    rows = df.join(thr, "model", "left")
    flagged = F.coalesce(F.col("p") >= F.col("threshold"), F.lit(False))
    keys = ["model", site]
    per = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.first("threshold").alias("threshold"),
        F.count_if((F.col("y") == 1) & flagged).alias("tp"),
        F.count_if(F.col("y") == 1).alias("pos"),
        F.count_if((F.col("y") != 1) & ~flagged).alias("tn"),
        F.count_if(F.col("y") != 1).alias("neg"))
    ranks = ranking_metrics(score_counts(df, keys), keys)
    out = (per.filter(F.col("n") >= min_n).join(ranks, keys, "left")
              .select(*keys, F.col("n").cast("long"), "threshold", "auc",
                      F.when(F.col("pos") > 0, F.col("tp") / F.col("pos")).alias("sensitivity"),
                      F.when(F.col("neg") > 0, F.col("tn") / F.col("neg")).alias("specificity")))
    spread_df = out.groupBy("model").agg(
        F.count("auc").alias("_k"), (F.max("auc") - F.min("auc")).alias("_r"))
    return (out.join(spread_df, "model", "left")
               .withColumn("auc_range", F.when(F.col("_k") >= 2, F.col("_r")))
               .withColumn("flagged", F.coalesce(F.col("auc_range") > spread, F.lit(False)))
               .drop("_k", "_r"))


def outcome_tag(y: str = "y", pred: str = "pred") -> F.Column:
    return (F.when((F.col(y) == 1) & (F.col(pred) == 1), "TP")
             .when((F.col(y) == 0) & (F.col(pred) == 0), "TN")
             .when((F.col(y) == 0) & (F.col(pred) == 1), "FP")
             .when((F.col(y) == 1) & (F.col(pred) == 0), "FN"))


def outcome_summary(df: DataFrame) -> DataFrame:
    tagged = df.withColumn("tag", outcome_tag()).filter(F.col("tag").isNotNull())
    quartiles = exact_quantiles(tagged, ["model", "tag"], "p", [0.25, 0.5, 0.75], "_q")
    return tagged.groupBy("model", "tag").agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_p")).join(quartiles, ["model", "tag"]).select(
        "model", "tag", F.col("n").cast("long"), "mean_p", F.element_at("_q", 1).alias("q1"),
        F.element_at("_q", 2).alias("median"), F.element_at("_q", 3).alias("q3"))


def error_slices(df: DataFrame, slices=("race", "site"), min_n: int = 20,
                 k: int = 10) -> DataFrame:
    """Per model, the k least accurate slices of at least ``min_n`` rows."""
    keys = ["model"] + list(slices)
    per = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("pred") == F.col("y"), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg((F.col("pred") - F.col("y")).cast("double")).alias("signed_error"),
        F.avg(F.abs(F.col("pred") - F.col("y")).cast("double")).alias("abs_error"))
    w = Window.partitionBy("model").orderBy(
        F.col("accuracy").asc(), F.col("n").desc(),
        *[F.col(s).asc_nulls_first() for s in slices])
    return (per.filter(F.col("n") >= min_n)
               .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
               .select(*keys, F.col("n").cast("long"), "accuracy", "signed_error", "abs_error"))


def contrast_outcomes(df: DataFrame, features, a: str = "FN", b: str = "TP") -> DataFrame:
    """Feature means of two outcome tags (missed and caught positives by
    default) and their difference, per model."""
    tagged = df.withColumn("tag", outcome_tag())
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.avg(F.when(F.col("tag") == a, F.col(f).cast("double"))).alias(f"a{i}"),
                 F.avg(F.when(F.col("tag") == b, F.col(f).cast("double"))).alias(f"b{i}")]
    wide = tagged.groupBy("model").agg(F.count_if(F.col("tag") == a).alias("n_a"),
                                       F.count_if(F.col("tag") == b).alias("n_b"), *aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"a{i}").alias("ma"),
                                        F.col(f"b{i}").alias("mb"))
                               for i, f in enumerate(features)])).alias("s")
    return wide.select("model", "n_a", "n_b", rows).select(
        "model", "s.feature", F.col("n_a").cast("long").alias(f"n_{a.lower()}"),
        F.col("n_b").cast("long").alias(f"n_{b.lower()}"),
        F.col("s.ma").alias(f"mean_{a.lower()}"), F.col("s.mb").alias(f"mean_{b.lower()}"),
        (F.col("s.ma") - F.col("s.mb")).alias("diff"))


def risk_bands(df: DataFrame, cut: float = 0.5, confident: float = 0.80) -> DataFrame:
    """Risk 'Higher' at p >= cut, confidence 'High' when max(p, 1-p) > confident."""
    return df.select(
        "encounter_id", "model", "p",
        F.when(F.col("p") >= cut, "Higher").otherwise("Lower").alias("risk"),
        F.when(F.greatest(F.col("p"), 1 - F.col("p")) > confident, "High")
         .otherwise("Moderate").alias("confidence"))

