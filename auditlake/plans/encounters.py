"""Hospital-encounter jobs: cohort cleaning, features, statistics, tests and
patient-level splits.

The cohort (one row per patient, first encounter) is built once per session
and folder, written as Parquet below the shared checkpoint folder and read
back, so the many downstream statistics start from a small columnar file.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.columns import count_true
from auditlake.operators import clean, encode, splits, stats
from auditlake.session import materialize, run_folder
from auditlake.sources.tables import read_table, require_columns, table_version

MEDICATIONS = ["metformin", "repaglinide", "nateglinide", "chlorpropamide", "glimepiride",
               "acetohexamide", "glipizide", "glyburide", "tolbutamide", "pioglitazone",
               "rosiglitazone", "acarbose", "miglitol", "troglitazone", "tolazamide",
               "examide", "citoglipton", "insulin", "glyburide_metformin",
               "glipizide_metformin", "glimepiride_pioglitazone", "metformin_rosiglitazone",
               "metformin_pioglitazone"]

INT_COLUMNS = ["admission_type_id", "discharge_disposition_id", "admission_source_id",
               "time_in_hospital", "num_lab_procedures", "num_procedures", "num_medications",
               "number_outpatient", "number_emergency", "number_inpatient", "number_diagnoses"]

TEST_FEATURES = ["time_in_hospital", "num_lab_procedures", "num_procedures", "num_medications",
                 "number_outpatient", "number_emergency", "number_inpatient",
                 "number_diagnoses"]

COHORT_COLUMNS = (["encounter_id", "patient_nbr", "race", "gender", "age"]
                  + INT_COLUMNS[:10] + ["diag_1", "diag_2", "diag_3", "number_diagnoses",
                                       "max_glu_serum", "a1c_result"]
                  + MEDICATIONS + ["change", "diabetes_med", "readmitted_binary"])

DROPPED = ["weight", "payer_code", "medical_specialty"]
# Discharge dispositions meaning death or hospice; such stays cannot be readmitted.
EXCLUDED_DISCHARGE = [11, 13, 14, 19, 20, 21]
GENDERS = ["Male", "Female"]
SENTINELS = ["?", "None"]
LABEL_CODE = "<30"

CATEGORICAL = ["race", "gender", "age", "admission_type_id", "a1c_result", "max_glu_serum",
               "insulin", "change", "diabetes_med", "diag_1_group"]

_COHORT_CACHE: dict = {}
_LOCK = threading.Lock()


def clean_encounters(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cohort rows and the per-step removal report.

    Identical rows once; '?' and 'None' to null; drop weight, payer code and
    specialty; exclude death / hospice discharges and genders other than Male
    and Female; unknown diagnoses become 'Unknown'; label = readmitted '<30';
    then the first encounter (smallest id) per patient.
    """
    require_columns(raw, ["encounter_id", "patient_nbr", "gender", "readmitted",
                          "discharge_disposition_id", "diag_1", "diag_2", "diag_3"],
                    "encounters")
    distinct = raw.dropDuplicates()
    nulled = clean.replace_sentinels(distinct, SENTINELS).drop(*DROPPED)
    kept, report = clean.filter_steps(nulled, [
        ("discharge_excluded", ~F.col("discharge_disposition_id").isin(EXCLUDED_DISCHARGE)),
        ("gender_not_male_female", F.col("gender").isin(GENDERS)),
    ])
    filled = clean.fill_constant(kept, {"diag_1": "Unknown", "diag_2": "Unknown",
                                        "diag_3": "Unknown"})
    labelled = filled.withColumn(
        "readmitted_binary", F.when(F.col("readmitted") == LABEL_CODE, 1).otherwise(0)
        .cast("int"))
    cohort = clean.one_row_per(labelled, "patient_nbr", [F.col("encounter_id").asc()])
    return cohort.select(*COHORT_COLUMNS), report


def cohort(spark: SparkSession, folder: str, rebuild: bool = False) -> DataFrame:
    """The cleaned cohort for ``folder``, written once per session."""
    key = (spark.sparkContext.applicationId, folder.rstrip("/"),
           table_version(spark, folder, "encounters"))
    with _LOCK:
        if rebuild or key not in _COHORT_CACHE:
            rows, _ = clean_encounters(read_table(spark, folder, "encounters"))
            base = run_folder(spark, "encounter-cohort")
            rows.write.mode("overwrite").parquet(base + "/cohort")
            cleaning_report(spark, folder).write.mode("overwrite").parquet(base + "/cleaning_report")
            _COHORT_CACHE[key] = spark.read.parquet(base + "/cohort")
        return _COHORT_CACHE[key]


def encounter_cohort_clean(spark: SparkSession, folder: str) -> DataFrame:
    return cohort(spark, folder)


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed by each cleaning step, in order (the last step is the
    reduction to one row per patient)."""
    raw = read_table(spark, folder, "encounters")
    rows, report = clean_encounters(raw)
    distinct = raw.dropDuplicates()
    extra = spark.createDataFrame([(0, "identical_rows", None), (99, "one_row_per_patient", None)],
                                  "step int, name string, rows_removed long")
    dup = raw.agg(F.count(F.lit(1))).scalar() - distinct.agg(F.count(F.lit(1))).scalar()
    kept = report.agg(F.sum("rows_removed")).scalar()
    last = distinct.agg(F.count(F.lit(1))).scalar() - kept - rows.agg(F.count(F.lit(1))).scalar()
    extra = extra.withColumn("rows_removed", F.when(F.col("step") == 0, dup).otherwise(last))
    return report.unionByName(extra).orderBy("step")


# ------------------------------------------------------------------ features

def icd9_group(code) -> F.Column:
    """Diagnosis group of an ICD-9 code text.

    'Unknown' and codes starting with E or V are external; other codes are
    read as numbers and grouped by range (inclusive bounds).  Diabetes is the
    exact code 250, so 250.83 falls under Other.
    """
    c = F.col(code) if isinstance(code, str) else code
    v = c.try_cast("double")

    def between(lo, hi):
        return (v >= lo) & (v <= hi)

    return (F.when(c.isNull() | (c == "Unknown") | c.startswith("E") | c.startswith("V"),
                   "Other / External")
             .when(between(390, 459) | (v == 785), "Circulatory")
             .when(between(460, 519) | (v == 786), "Respiratory")
             .when(between(520, 579) | (v == 787), "Digestive")
             .when(v == 250, "Diabetes")
             .when(between(800, 999), "Injury")
             .when(between(710, 739), "Musculoskeletal")
             .when(between(580, 629) | (v == 788), "Genitourinary")
             .when(between(140, 239), "Neoplasm")
             .otherwise("Other"))


# Ordinal codes of lab results; untested (null) is 0.
A1C_ORDER = {"Norm": 1, ">7": 2, ">8": 3}
GLU_ORDER = {"Norm": 1, ">200": 2, ">300": 3}


def recode(c: str, mapping: dict, default: int = 0) -> F.Column:
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, F.col(c)), F.lit(default)).cast("int")


def age_ordinal(c: str = "age") -> F.Column:
    """Decade index of an age band: '[0-10)' -> 0 ... '[90-100)' -> 9."""
    lo = F.regexp_extract(F.col(c), r"^\[(\d+)-", 1)
    return F.when(lo != "", (lo.cast("int") / 10).cast("int"))


def encounter_features(cohort_df: DataFrame, keep=()) -> DataFrame:
    """Model features per cohort patient; ``keep`` carries other cohort columns."""
    meds = [F.col(m) for m in MEDICATIONS]
    return cohort_df.select(
        "patient_nbr", age_ordinal().alias("age_ord"),
        recode("a1c_result", A1C_ORDER).alias("a1c_ord"),
        recode("max_glu_serum", GLU_ORDER).alias("glu_ord"),
        count_true(*[m != "No" for m in meds]).alias("meds_used"),
        count_true(*[m.isin("Down", "Up") for m in meds]).alias("meds_changed"),
        count_true(*[m == "Up" for m in meds]).alias("meds_up"),
        (F.col("number_outpatient") + F.col("number_emergency") + F.col("number_inpatient"))
        .cast("int").alias("total_visits"),
        icd9_group("diag_1").alias("diag_1_group"),
        F.when(F.col("change") == "Ch", 1).otherwise(0).cast("int").alias("change_flag"),
        F.when(F.col("diabetes_med") == "Yes", 1).otherwise(0).cast("int")
        .alias("diabetes_med_flag"),
        "readmitted_binary", *keep)


def with_groups(cohort_df: DataFrame) -> DataFrame:
    return cohort_df.withColumn("diag_1_group", icd9_group("diag_1"))


def encounter_features_q(spark: SparkSession, folder: str) -> DataFrame:
    return encounter_features(cohort(spark, folder))


def encounter_sentinel_summary(spark: SparkSession, folder: str) -> DataFrame:
    from auditlake.operators.profile import sentinel_summary
    return sentinel_summary(read_table(spark, folder, "encounters"), "?")


def readmission_rate_by_level(spark: SparkSession, folder: str) -> DataFrame:
    return stats.target_rate(with_groups(cohort(spark, folder)), CATEGORICAL,
                             "readmitted_binary")


def readmission_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    return stats.chi_square(with_groups(cohort(spark, folder)), CATEGORICAL,
                            "readmitted_binary")


def readmission_mann_whitney(spark: SparkSession, folder: str) -> DataFrame:
    return stats.mann_whitney(cohort(spark, folder), TEST_FEATURES, "readmitted_binary")


def encounter_describe(spark: SparkSession, folder: str) -> DataFrame:
    return stats.describe(cohort(spark, folder), INT_COLUMNS)


def encounter_skewness(spark: SparkSession, folder: str) -> DataFrame:
    return stats.skewness(cohort(spark, folder), INT_COLUMNS)


def encounter_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return stats.iqr_outliers(cohort(spark, folder), INT_COLUMNS)


def encounter_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return stats.correlations(cohort(spark, folder), INT_COLUMNS + ["readmitted_binary"])


def encounter_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    return encode.one_hot_long(cohort(spark, folder), "patient_nbr",
                               ["race", "gender", "admission_source_id"])


def age_recode_audit(spark: SparkSession, folder: str) -> DataFrame:
    rows = cohort(spark, folder).select("age", age_ordinal().alias("age_ord"))
    return rows.groupBy("age", "age_ord").agg(F.count(F.lit(1)).alias("rows")).select(
        "age", F.col("age_ord").cast("int"), F.col("rows").cast("long"))


def group_rate_effect_sizes(spark: SparkSession, folder: str, group: str = "race") -> DataFrame:
    """Cohen's h between the readmission rates of every pair of groups.

    The per-group rates are a small aggregate (one row per group); pairs are
    formed on that reduced table only.
    """
    rates = (cohort(spark, folder).filter(F.col(group).isNotNull())
             .groupBy(group).agg(F.avg("readmitted_binary").alias("rate")))
    a = rates.select(F.col(group).alias("group_a"), F.col("rate").alias("rate_a"))
    b = rates.select(F.col(group).alias("group_b"), F.col("rate").alias("rate_b"))
    pairs = a.join(b, F.col("group_a") < F.col("group_b"))
    h = stats.cohen_h(F.col("rate_a"), F.col("rate_b"))
    return pairs.select("group_a", "group_b", "rate_a", "rate_b", h.alias("h"),
                        F.abs(h).alias("abs_h"))


def readmission_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Class weights in three schemes: normalised inverse frequency,
    'balanced' n / (k n_c), and negatives / positives."""
    counts = cohort(spark, folder).groupBy(F.col("readmitted_binary").alias("class")).agg(
        F.count(F.lit(1)).alias("n_c"))
    totals = counts.agg(F.sum("n_c").alias("n"), F.count(F.lit(1)).alias("k"),
                        F.sum(1.0 / F.col("n_c")).alias("inv_sum"),
                        F.sum(F.when(F.col("class") == 1, F.col("n_c"))).alias("pos"),
                        F.sum(F.when(F.col("class") == 0, F.col("n_c"))).alias("neg"))
    t = totals.first()
    pos_weight = (t["neg"] or 0) / t["pos"] if t["pos"] else None
    return counts.select(
        F.col("class").cast("int"), F.col("n_c").cast("long"),
        (F.lit(t["k"]) * (1.0 / F.col("n_c")) / F.lit(t["inv_sum"])).alias("inverse"),
        (F.lit(t["n"]) / (F.lit(t["k"]) * F.col("n_c"))).cast("double").alias("balanced"),
        F.lit(pos_weight).cast("double").alias("pos_weight"))


def readmission_stratified_folds(spark: SparkSession, folder: str, k: int = 5,
                                 seed: int = 42) -> DataFrame:
    folds = splits.stratified_folds(cohort(spark, folder).select(
        "patient_nbr", "readmitted_binary"), "patient_nbr", "readmitted_binary", k, seed)
    return folds.select("patient_nbr", "readmitted_binary", "fold")


def patient_split(df: DataFrame, seed: int = 42) -> DataFrame:
    return splits.group_split(df, "patient_nbr", 0.15, 0.15, seed)


def patient_group_split(spark: SparkSession, folder: str, seed: int = 42,
                        check: bool = True) -> DataFrame:
    """Every encounter of a patient lands in one of train / validation / test."""
    rows = read_table(spark, folder, "encounters").select("encounter_id", "patient_nbr")
    out = patient_split(rows.dropDuplicates(), seed).select("encounter_id", "patient_nbr",
                                                            "split")
    if check:
        splits.check_disjoint_groups(out, "patient_nbr")
        materialize(splits.split_report(out, "patient_nbr"), "patient-split-report")
    return out


def split_overlap_check(spark: SparkSession, folder: str) -> DataFrame:
    return splits.split_overlap(patient_group_split(spark, folder, check=False), "patient_nbr")


def majority_baseline(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Predict the training majority class (ties to 0) for every test patient."""
    split = patient_split(cohort(spark, folder), seed)
    counts = split.filter(F.col("split") == "train").agg(
        F.count_if(F.col("readmitted_binary") == 1).alias("p"),
        F.count_if(F.col("readmitted_binary") == 0).alias("q"))
    majority = counts.select(F.when(F.col("p") > F.col("q"), 1).otherwise(0)).scalar()
    return split.filter(F.col("split") == "test").select(
        "patient_nbr", F.col("readmitted_binary").cast("int").alias("y"),
        majority.cast("int").alias("pred"))


# ------------------------------------------------------ raw-table inventory

def raw_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """The raw encounter rows with exact copies of an encounter removed."""
    return read_table(spark, folder, "encounters").dropDuplicates(["encounter_id"])


def encounter_cardinality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw encounter column: type, distinct values, nulls, percent unique
    and the three smallest values."""
    from auditlake.operators import profile
    return profile.schema_audit(raw_encounters(spark, folder), "encounters")


def encounter_patient_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters, patients, encounters per patient and how many patients come
    back: why rows cannot be split at random without leaking patients."""
    from auditlake.operators import profile
    return profile.key_multiplicity(raw_encounters(spark, folder), "patient_nbr")


def readmitted_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters per raw readmission class, with shares and the imbalance
    ratio of the largest to the smallest class."""
    return stats.value_counts(raw_encounters(spark, folder), "readmitted")


#: Visit counts with long right tails, compressed by log(1 + x) for linear models.
SKEWED_COUNTS = ["number_outpatient", "number_emergency", "number_inpatient", "total_visits"]


def encounter_log_features(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort features with the skewed visit counts replaced by log(1 + x)."""
    from auditlake.functions.columns import log1p_cols
    table = encounter_features(cohort(spark, folder),
                               keep=("number_outpatient", "number_emergency",
                                     "number_inpatient"))
    return log1p_cols(table, SKEWED_COUNTS)


# DuckDB statements over the raw tables that state what some of these jobs
# return; tests compare the jobs with them.
ENCOUNTER_PATIENT_MULTIPLICITY_SQL = """
WITH e AS (SELECT DISTINCT ON (encounter_id) * FROM encounters),
per AS (SELECT patient_nbr, COUNT(*) AS n FROM e WHERE patient_nbr IS NOT NULL GROUP BY 1),
s AS (SELECT COUNT(*) AS entities, COUNT(*) FILTER (WHERE n > 1) AS with_several,
             COUNT(*) FILTER (WHERE n = 1) AS with_one, MAX(n) AS most_rows FROM per)
SELECT CAST((SELECT COUNT(*) FROM e) AS BIGINT) AS rows, CAST(entities AS BIGINT) AS entities,
       CASE WHEN entities > 0 THEN (SELECT COUNT(*) FROM e) / entities END AS rows_per_entity,
       CAST(COALESCE(most_rows, 0) AS BIGINT) AS most_rows,
       CAST(with_several AS BIGINT) AS with_several, CAST(with_one AS BIGINT) AS with_one,
       ROUND(CASE WHEN entities > 0 THEN 100.0 * with_several / entities ELSE 0 END, 2)
         AS several_pct
FROM s
"""

READMITTED_VALUE_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT ON (encounter_id) * FROM encounters),
c AS (SELECT readmitted, COUNT(*) AS n FROM e WHERE readmitted IS NOT NULL GROUP BY 1)
SELECT readmitted, CAST(n AS BIGINT) AS n, n / SUM(n) OVER () AS share,
       MAX(n) OVER () / MIN(n) OVER () AS imbalance_ratio
FROM c ORDER BY n DESC, readmitted
"""
