"""Jobs over stored readmission risk scores: metrics, curves, model
comparison, fairness audits and resampling inference.

Input rows are ``risk_scores``: one row per (encounter, model) with the true
label ``y``, score ``p`` and prediction ``pred``; identical repeated rows
count once.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.operators import fairness, metrics, resample
from auditlake.session import run_folder
from auditlake.sources.tables import read_table, require_columns

RISK_COLUMNS = ["encounter_id", "model", "y", "p", "pred", "race", "site"]


def scores(spark: SparkSession, folder: str) -> DataFrame:
    df = require_columns(read_table(spark, folder, "risk_scores"), RISK_COLUMNS, "risk_scores")
    return df.select(*RISK_COLUMNS).dropDuplicates()


def model_names(df: DataFrame) -> list[str]:
    """Distinct model names."""
    rows = df.select("model").distinct().orderBy("model").collect()
    return [r["model"] for r in rows]


def model_binary_metrics(spark, folder):
    return metrics.binary_metrics(scores(spark, folder))


def model_confusion_matrix(spark, folder):
    return metrics.confusion_matrix(scores(spark, folder))


def model_roc_curve(spark, folder):
    return metrics.roc_curve(scores(spark, folder))


def model_pr_curve(spark, folder):
    return metrics.pr_curve(scores(spark, folder))


def threshold_sweep(spark, folder):
    return metrics.threshold_sweep(scores(spark, folder))


def youden_threshold(spark, folder):
    return metrics.youden(scores(spark, folder))


def model_log_loss(spark, folder):
    return metrics.log_loss(scores(spark, folder))


def model_leaderboard(spark, folder):
    return metrics.leaderboard(scores(spark, folder))


def model_calibration(spark, folder):
    """Whether scores can be read as probabilities: reliability table, Brier score and calibration error."""
    return metrics.calibration(scores(spark, folder))


def site_weighted_metrics(spark, folder):
    """Each site's own evaluation combined into one figure per model and metric."""
    return metrics.site_weighted(scores(spark, folder))


def model_interval_comparison(spark, folder):
    """Models by accuracy, with intervals compared with the majority baseline's."""
    return resample.interval_comparison(scores(spark, folder))


def mcnemar_model_pairs(spark, folder):
    df = scores(spark, folder)
    return metrics.mcnemar_pairs(df, model_names(df))


def class_report(spark, folder):
    return metrics.class_report(scores(spark, folder))


def risk_band_scoring(spark, folder):
    return fairness.risk_bands(scores(spark, folder))


def subgroup_metrics(spark, folder):
    return fairness.subgroup_metrics(scores(spark, folder), "race", 10)


def age_band_subgroup_metrics(spark, folder, min_n: int = 10):
    """Per model and broad age band of at least ``min_n`` scored encounters:
    size, prevalence, F1, recall, precision and AUC.  The band comes from the
    encounter's age (joined on the encounter id, never on row position)."""
    from auditlake.functions.columns import age_to_broad
    from auditlake.plans.encounters import age_ordinal, raw_encounters

    ages = raw_encounters(spark, folder).select(
        "encounter_id", age_to_broad(age_ordinal("age")).alias("age_band"))
    return fairness.subgroup_metrics(scores(spark, folder).join(ages, "encounter_id", "left"),
                                     "age_band", min_n).orderBy("model", "age_band")


def recall_disparity_ratio(spark, folder):
    return fairness.recall_disparity(subgroup_metrics(spark, folder))


def site_equity(spark, folder):
    return fairness.site_equity(scores(spark, folder), "site", 5)


def outcome_summary(spark, folder):
    return fairness.outcome_summary(scores(spark, folder))


def error_slices(spark, folder):
    return fairness.error_slices(scores(spark, folder), ("race", "site"), 20, 10)


ENCOUNTER_FEATURES = ["time_in_hospital", "num_lab_procedures", "num_procedures",
                      "num_medications", "number_outpatient", "number_emergency",
                      "number_inpatient", "number_diagnoses"]


def missed_positive_contrast(spark, folder):
    """Feature means of missed (FN) and caught (TP) positives per model."""
    enc = (read_table(spark, folder, "encounters").select("encounter_id", *ENCOUNTER_FEATURES)
           .dropDuplicates(["encounter_id"]))
    joined = scores(spark, folder).join(enc, "encounter_id", "inner")
    return fairness.contrast_outcomes(joined, ENCOUNTER_FEATURES, "FN", "TP")


def bootstrap_metric_intervals(spark, folder, n_boot: int = 1000, seed: int = 42):
    return resample.bootstrap_intervals(scores(spark, folder), "encounter_id", n_boot,
                                        0.95, seed)


def bootstrap_auc_difference(spark, folder, model_a: str | None = None,
                             model_b: str | None = None, n_boot: int = 1000, seed: int = 42):
    """Paired AUC difference of two models (default: the two best by AUC)."""
    df = scores(spark, folder)
    if model_a is None or model_b is None:
        board = metrics.leaderboard(df).orderBy("rank").limit(2).collect()
        model_a, model_b = board[0]["model"], board[1]["model"]
    return resample.bootstrap_auc_difference(df, model_a, model_b, "encounter_id", n_boot,
                                             0.95, 0.05, seed)


def permutation_test_metric(spark, folder, n_perm: int = 500, seed: int = 42):
    return resample.permutation_test(scores(spark, folder), n_perm, seed)


METRIC_NAMES = ["accuracy", "balanced_accuracy", "precision", "recall", "specificity", "npv",
                "f1", "auc", "ap"]

METRIC_DOC_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("counts", T.StructType([T.StructField(c, T.LongType())
                                          for c in ("tp", "tn", "fp", "fn")])),
    T.StructField("metrics", T.StructType([T.StructField(m, T.DoubleType())
                                           for m in METRIC_NAMES])),
])


def write_metric_document(m: DataFrame, path: str) -> None:
    """One nested JSON record per model: counts and metrics."""
    doc = m.select("model", F.struct("tp", "tn", "fp", "fn").alias("counts"),
                   F.struct(*METRIC_NAMES).alias("metrics"))
    doc.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_metric_document(spark: SparkSession, path: str) -> DataFrame:
    """Read the metric documents back with a fixed schema, as a long table."""
    doc = spark.read.schema(METRIC_DOC_SCHEMA).json(path)
    return doc.select("model", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"metrics.{m}").alias("value"))
        for m in METRIC_NAMES])).alias("s")).select("model", "s.metric", "s.value")


def metrics_document_export(spark, folder):
    path = run_folder(spark, "metric-document")
    write_metric_document(metrics.binary_metrics(scores(spark, folder)), path)
    return read_metric_document(spark, path)




# DuckDB statements over the raw tables that state what some of these jobs
# return; tests compare the jobs with them.
MODEL_CONFUSION_MATRIX_SQL = """
WITH d AS (SELECT DISTINCT * FROM risk_scores),
cells AS (SELECT m.model, v.y, v.pred FROM (SELECT DISTINCT model FROM d) m,
          (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(y, pred)),
c AS (SELECT model, y, pred, COUNT(*) AS n FROM d GROUP BY 1, 2, 3),
r AS (SELECT model, y, COUNT(*) AS n FROM d GROUP BY 1, 2)
SELECT cells.model, cells.y, cells.pred, COALESCE(c.n, 0) AS n,
       CASE WHEN r.n IS NULL THEN 0.0 ELSE COALESCE(c.n, 0) / r.n END AS row_share
FROM cells LEFT JOIN c USING (model, y, pred) LEFT JOIN r USING (model, y)
"""

THRESHOLD_SWEEP_SQL = """
WITH d AS (SELECT DISTINCT * FROM risk_scores),
t AS (SELECT CAST(x AS DOUBLE) AS threshold
      FROM (VALUES (0.30), (0.35), (0.40), (0.45), (0.50), (0.55), (0.60)) v(x)),
a AS (SELECT d.model, t.threshold,
             SUM(CASE WHEN d.p >= t.threshold THEN 1 ELSE 0 END) AS flagged,
             SUM(CASE WHEN d.p >= t.threshold AND d.y = 1 THEN 1 ELSE 0 END) AS tp,
             SUM(CASE WHEN d.y = 1 THEN 1 ELSE 0 END) AS pos
      FROM d, t GROUP BY 1, 2)
SELECT model, threshold, flagged,
       CASE WHEN flagged = 0 THEN 0.0 ELSE tp / flagged END AS precision,
       CASE WHEN pos = 0 THEN 0.0 ELSE tp / pos END AS recall,
       CASE WHEN flagged + pos = 0 THEN 0.0 ELSE 2.0 * tp / (flagged + pos) END AS f1
FROM a
"""

MODEL_BINARY_METRICS_SQL = """
WITH d AS (SELECT DISTINCT * FROM risk_scores),
c AS (SELECT model,
             SUM(CASE WHEN y = 1 AND pred = 1 THEN 1 ELSE 0 END) AS tp,
             SUM(CASE WHEN y = 0 AND pred = 0 THEN 1 ELSE 0 END) AS tn,
             SUM(CASE WHEN y = 0 AND pred = 1 THEN 1 ELSE 0 END) AS fp,
             SUM(CASE WHEN y = 1 AND pred = 0 THEN 1 ELSE 0 END) AS fn
      FROM d GROUP BY model),
ranked AS (SELECT model, y,
                  RANK() OVER (PARTITION BY model ORDER BY p)
                  + (COUNT(*) OVER (PARTITION BY model, p) - 1) / 2.0 AS r
           FROM d),
auc AS (SELECT model, SUM(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS P,
               SUM(CASE WHEN y = 1 THEN 0 ELSE 1 END) AS N,
               SUM(CASE WHEN y = 1 THEN r ELSE 0 END) AS rsum
        FROM ranked GROUP BY model),
s AS (SELECT model, p, SUM(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS pos, COUNT(*) AS n
      FROM d GROUP BY model, p),
cum AS (SELECT model, pos,
               SUM(pos) OVER (PARTITION BY model ORDER BY p DESC) AS cpos,
               SUM(n) OVER (PARTITION BY model ORDER BY p DESC) AS call
        FROM s),
ap AS (SELECT model, SUM(pos * 1.0 * cpos / call) AS apnum, SUM(pos) AS P FROM cum
       GROUP BY model)
SELECT c.model, c.tp, c.tn, c.fp, c.fn,
       (c.tp + c.tn) * 1.0 / (c.tp + c.tn + c.fp + c.fn) AS accuracy,
       ((CASE WHEN c.tp + c.fn = 0 THEN 0.0 ELSE c.tp * 1.0 / (c.tp + c.fn) END)
        + (CASE WHEN c.tn + c.fp = 0 THEN 0.0 ELSE c.tn * 1.0 / (c.tn + c.fp) END)) / 2
         AS balanced_accuracy,
       CASE WHEN c.tp + c.fp = 0 THEN 0.0 ELSE c.tp * 1.0 / (c.tp + c.fp) END AS precision,
       CASE WHEN c.tp + c.fn = 0 THEN 0.0 ELSE c.tp * 1.0 / (c.tp + c.fn) END AS recall,
       CASE WHEN c.tn + c.fp = 0 THEN 0.0 ELSE c.tn * 1.0 / (c.tn + c.fp) END AS specificity,
       CASE WHEN c.tn + c.fn = 0 THEN 0.0 ELSE c.tn * 1.0 / (c.tn + c.fn) END AS npv,
       CASE WHEN 2 * c.tp + c.fp + c.fn = 0 THEN 0.0
            ELSE 2.0 * c.tp / (2 * c.tp + c.fp + c.fn) END AS f1,
       CASE WHEN auc.P > 0 AND auc.N > 0
            THEN (auc.rsum - auc.P * (auc.P + 1) / 2.0) / (auc.P * auc.N) END AS auc,
       CASE WHEN ap.P > 0 THEN ap.apnum / ap.P END AS ap
FROM c JOIN auc USING (model) JOIN ap USING (model)
"""

RISK_BAND_SCORING_SQL = """
SELECT encounter_id, model, p,
       CASE WHEN p >= 0.5 THEN 'Higher' ELSE 'Lower' END AS risk,
       CASE WHEN GREATEST(p, 1 - p) > 0.80 THEN 'High' ELSE 'Moderate' END AS confidence
FROM (SELECT DISTINCT * FROM risk_scores)
"""

MCNEMAR_MODEL_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT * FROM risk_scores),
j AS (SELECT a.model AS model_a, b.model AS model_b,
             CASE WHEN a.pred = a.y AND b.pred <> b.y THEN 1 ELSE 0 END AS ob,
             CASE WHEN a.pred <> a.y AND b.pred = b.y THEN 1 ELSE 0 END AS oc
      FROM d a JOIN d b ON a.encounter_id = b.encounter_id AND a.model < b.model),
s AS (SELECT model_a, model_b, COUNT(*) AS n, SUM(ob) AS b, SUM(oc) AS c FROM j GROUP BY 1, 2)
SELECT model_a, model_b, n, b, c,
       CASE WHEN b + c = 0 THEN 0.0 ELSE POWER(ABS(b - c) - 1, 2) / (b + c) END AS statistic
FROM s
"""
