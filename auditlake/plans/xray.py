"""Chest x-ray corpus jobs: manifest, validation, de-duplication,
screening, statistics, splits and shards.

The corpus table holds one row per image path with its decoded greyscale
pixels.  The curated set (manifest -> valid -> unique -> screened) is built
once per session and folder and written as Parquet; splits and shards read it.
"""

from __future__ import annotations

import threading

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.columns import keyed_uniform
from auditlake.operators import images, splits
from auditlake.session import materialize, run_folder
from auditlake.sources import files
from auditlake.sources.tables import read_table, require_columns, table_version

CORPUS_COLUMNS = ["image_path", "label", "site", "dataset", "height", "width", "channels",
                  "pixels"]

_CACHE: dict = {}
_LOCK = threading.Lock()


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    return require_columns(read_table(spark, folder, "xray_images"), CORPUS_COLUMNS,
                           "xray_images")


def xray_manifest(spark, folder):
    """Images with a label.  Rows dropped per unparsable label are written beside it."""
    kept, dropped = images.manifest(corpus(spark, folder))
    materialize(dropped, "xray-manifest-report")
    return kept


def valid_images(spark, folder) -> tuple[DataFrame, DataFrame]:
    raw = corpus(spark, folder)
    kept, _ = images.manifest(raw)
    return images.validate(kept, raw)


def xray_validate(spark, folder):
    """Images whose pixels fit their size.  The others are written with the reason."""
    kept, rejects = valid_images(spark, folder)
    materialize(rejects.select("image_path", "reason"), "xray-rejects")
    return kept.select("image_path", "label", "site", "height", "width")


def curated(spark: SparkSession, folder: str) -> dict:
    """Unique and screened images, written once per session."""
    key = (spark.sparkContext.applicationId, folder.rstrip("/"),
           table_version(spark, folder, "xray_images"))
    with _LOCK:
        if key not in _CACHE:
            valid, rejects = valid_images(spark, folder)
            base = run_folder(spark, "xray-curated")
            rejects.write.mode("overwrite").parquet(base + "/rejects")
            images.dedup(valid).write.mode("overwrite").parquet(base + "/unique")
            unique = spark.read.parquet(base + "/unique")
            kept, report = images.screen(unique)
            kept.write.mode("overwrite").parquet(base + "/screened")
            report.write.mode("overwrite").parquet(base + "/screen_report")
            _CACHE[key] = {"unique": unique, "screened": spark.read.parquet(base + "/screened"),
                           "base": base}
        return _CACHE[key]


def xray_dedup(spark, folder):
    return curated(spark, folder)["unique"].select("image_path", "label", "copies_removed")


def xray_screen(spark, folder):
    return curated(spark, folder)["screened"].select("image_path", "label", "variance",
                                                     "aspect", "aspect_flag")


def xray_image_stats(spark, folder):
    valid, _ = valid_images(spark, folder)
    stats = images.image_stats(valid)
    images.label_summary(stats).write.mode("overwrite").parquet(
        run_folder(spark, "xray-label-summary"))
    return stats


def xray_channel_stats(spark, folder):
    return images.channel_stats(curated(spark, folder)["screened"])


SPLIT_FRACTIONS = {"test": 0.15, "validation": 0.15}


def split_table(spark, folder, seed: int = 42) -> DataFrame:
    screened = curated(spark, folder)["screened"]
    return splits.stratified_split(screened.select("image_path", "label", "site"),
                                   "image_path", "label", SPLIT_FRACTIONS, seed)


def xray_stratified_split(spark, folder, seed: int = 42):
    """Per label, round(0.15 n) test and validation images; one output
    folder per split and site (partitioned Parquet)."""
    out = split_table(spark, folder, seed)
    files.write_splits(out, run_folder(spark, "xray-splits"), ("split", "site"))
    return out.select("image_path", "label", "split")


def site_split_report(spark, folder):
    s = split_table(spark, folder)
    per = s.groupBy("split", "site", "label").agg(F.count(F.lit(1)).alias("n"))
    tot = s.groupBy("split", "site").agg(F.count(F.lit(1)).alias("_t"))
    return per.join(tot, ["split", "site"]).select(
        "split", "site", "label", F.col("n").cast("long"), (F.col("n") / F.col("_t"))
        .alias("share"))


def train_images(spark, folder) -> DataFrame:
    return split_table(spark, folder).filter(F.col("split") == "train")


def xray_uniform_shards(spark, folder, n_shards: int = 5, seed: int = 42):
    shards = splits.uniform_shards(train_images(spark, folder).select("image_path"),
                                   "image_path", n_shards, seed)
    return require_coverage(shards, split_table(spark, folder)).select("image_path", "shard")


def require_coverage(shards: DataFrame, split: DataFrame) -> DataFrame:
    """``shards``, if they hold every training image once and no other; an error otherwise."""
    check = shard_coverage(shards, split).first()
    if not check["ok"]:
        raise ValueError(f"shards overlap, miss training images or hold others: {check.asDict()}")
    return shards


def shard_coverage(shards: DataFrame, split: DataFrame) -> DataFrame:
    """Shards avoid the holdouts and together equal the training set."""
    train = split.filter(F.col("split") == "train").select("image_path").distinct()
    holdout = split.filter(F.col("split") != "train").select("image_path").distinct()
    per_path = shards.groupBy("image_path").agg(F.count_distinct("shard").alias("_k"))
    flagged = (per_path.join(train.withColumn("_train", F.lit(True)), "image_path", "full")
                       .join(holdout.withColumn("_hold", F.lit(True)), "image_path", "left"))
    agg = flagged.agg(
        F.count_if(F.col("_train")).alias("train_images"),
        F.count_if(F.col("_k").isNotNull()).alias("shard_images"),
        F.count_if(F.col("_k").isNotNull() & F.col("_hold").isNotNull()).alias("in_holdout"),
        F.count_if(F.col("_train") & F.col("_k").isNull()).alias("missing"),
        F.count_if(F.col("_k") > 1).alias("overlap"))
    return agg.select(*[F.col(c).cast("long") for c in
                        ("train_images", "shard_images", "in_holdout", "missing", "overlap")],
                      ((F.col("in_holdout") == 0) & (F.col("missing") == 0)
                       & (F.col("overlap") == 0)).alias("ok"))


def xray_shard_coverage(spark, folder):
    shards = splits.uniform_shards(train_images(spark, folder).select("image_path"),
                                   "image_path", 5, 42)
    return shard_coverage(shards, split_table(spark, folder))


def dirichlet_quotas(class_counts: dict, n_shards: int, alpha: float = 0.5,
                     min_size: int = 10, seed: int = 42, max_retries: int = 100) -> dict:
    """Per class, shard counts from Dirichlet(alpha) proportions rounded by
    largest remainder; redrawn until every shard holds ``min_size`` rows.
    Works on class counts only."""
    rng = np.random.default_rng(seed)
    for _ in range(max_retries):
        quotas = {}
        for c, n in sorted(class_counts.items()):
            p = rng.dirichlet([alpha] * n_shards)
            exact = p * n
            base = np.floor(exact).astype(int)
            rest = int(n - base.sum())
            order = np.argsort(-(exact - base), kind="stable")
            base[order[:rest]] += 1
            quotas[c] = base.tolist()
        sizes = np.sum([q for q in quotas.values()], axis=0)
        if sizes.min() >= min_size:
            return quotas
    raise ValueError(f"no Dirichlet draw gave every shard {min_size} rows "
                     f"in {max_retries} tries")


def label_skew_shards(df: DataFrame, key: str, label: str, n_shards: int = 5,
                      alpha: float = 0.5, min_size: int = 4, seed: int = 42) -> DataFrame:
    """Shard rows by label with Dirichlet proportions per class; rows of a
    class are dealt to shards in keyed-hash order by the drawn counts."""
    counts = {r[label]: r["n"] for r in
              df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = dirichlet_quotas(counts, n_shards, alpha, min_size, seed, max_retries=1000)
    bounds = {c: np.cumsum(q).tolist() for c, q in quotas.items()}
    keyed = df.withColumn("_u", keyed_uniform(key, seed, "dirichlet"))
    pos = splits.position_within(keyed, [label], [F.col("_u").asc(), F.col(key).asc()])
    shard = None
    for c, cum in bounds.items():
        expr = None
        for s, upper in enumerate(cum):
            cond = F.col("pos") < upper
            expr = F.when(cond, s) if expr is None else expr.when(cond, s)
        shard = (F.when(F.col(label) == c, expr) if shard is None
                 else shard.when(F.col(label) == c, expr))
    return pos.withColumn("shard", shard.cast("int")).drop("pos", "_u", "_g_size")


def xray_label_skew_shards(spark, folder, n_shards: int = 5, alpha: float = 0.5,
                           min_size: int = 4, seed: int = 42):
    train = train_images(spark, folder).select("image_path", "label")
    shards = label_skew_shards(train, "image_path", "label", n_shards, alpha, min_size, seed)
    return require_coverage(materialize(shards, "label-skew-shards"), split_table(spark, folder)).select("image_path", "shard")


def site_weighted_average(spark, folder, height: int = 32, width: int = 32):
    """Sample-weighted mean of per-site mean images (32 x 32)."""
    screened = curated(spark, folder)["screened"].filter(
        (F.col("height") == height) & (F.col("width") == width))
    updates = images.site_mean_vectors(screened)
    return images.weighted_average(updates, "n", "values")




# DuckDB statement over the raw corpus table stating what xray_manifest returns.
XRAY_MANIFEST_SQL = """
WITH s AS (SELECT image_path, dataset, site,
                  regexp_replace(string_split(image_path, '/')[-1], '\\.png$', '') AS stem
           FROM xray_images),
t AS (SELECT *, CASE WHEN strpos(stem, '_') > 0 THEN string_split(stem, '_')[-1] END AS tok
      FROM s)
SELECT image_path, CAST(tok AS INTEGER) AS label, dataset, site
FROM t WHERE tok IN ('0', '1')
"""
