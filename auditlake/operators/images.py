"""Image-corpus curation over decoded greyscale pixels.

Images are rows ``(image_path, height, width, channels, pixels array<int>)``.
Per-image statistics use Spark's higher-order array functions, so they run
inside whole-stage code generation without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_from_path(path) -> F.Column:
    """Label token of a file name: the text after the last '_' of the stem
    (the name without folders and without a final '.png'), if it is exactly
    '0' or '1'; otherwise -1 (also when the stem has no '_')."""
    p = F.col(path) if isinstance(path, str) else path
    name = F.element_at(F.split(p, "/"), -1)
    stem = F.regexp_replace(name, r"\.png$", "")
    token = F.when(F.instr(stem, "_") > 0, F.element_at(F.split(stem, "_"), -1))
    return F.when(token == "0", 0).when(token == "1", 1).otherwise(-1).cast("int")


def manifest(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Manifest rows with labels 0 and 1, and a report of rows dropped per
    unparsable label token."""
    parsed = images.select("image_path", label_from_path("image_path").alias("label"),
                           "dataset", "site")
    kept = parsed.filter(F.col("label").isin(0, 1))
    name = F.element_at(F.split("image_path", "/"), -1)
    stem = F.regexp_replace(name, r"\.png$", "")
    token = F.when(F.instr(stem, "_") > 0, F.element_at(F.split(stem, "_"), -1)).otherwise(
        F.lit("<none>"))
    dropped = (images.filter(~label_from_path("image_path").isin(0, 1))
                     .groupBy(token.alias("label_token")).agg(F.count(F.lit(1)).alias("rows")))
    return kept, dropped


def validate(manifest_df: DataFrame, pixels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep rows with readable, complete pixel data; reject the rest with a
    reason ('unreadable' or 'truncated')."""
    joined = manifest_df.join(pixels.select("image_path", "height", "width", "channels",
                                            "pixels"), "image_path", "left")
    dims_ok = ((F.col("height") > 0) & (F.col("width") > 0) & (F.col("channels") > 0))
    unreadable = F.col("pixels").isNull() | ~F.coalesce(dims_ok, F.lit(False))
    truncated = F.size("pixels") != F.col("height") * F.col("width") * F.col("channels")
    tagged = joined.withColumn("reason", F.when(unreadable, "unreadable")
                               .when(truncated, "truncated"))
    kept = tagged.filter(F.col("reason").isNull()).drop("reason")
    rejects = tagged.filter(F.col("reason").isNotNull()).select("image_path", "reason")
    return kept, rejects


def dedup(valid: DataFrame) -> DataFrame:
    """One image per group of identical (height, width, pixels); the
    smallest path is kept with the count of copies removed."""
    groups = valid.groupBy("height", "width", "pixels").agg(
        F.min("image_path").alias("image_path"), F.count(F.lit(1)).alias("_n"))
    return (groups.select("image_path", (F.col("_n") - 1).cast("int").alias("copies_removed"))
                  .join(valid.drop("pixels", "height", "width"), "image_path", "inner")
                  .join(valid.select("image_path", "height", "width", "pixels"), "image_path"))


def pixel_moments(col: str = "pixels") -> dict:
    """n, mean, population variance, min and max of an int array column.

    Sums of values and of squares are exact integers (decimal), so the
    variance (n * sum(x^2) - sum(x)^2) / n^2 has no cancellation error and
    each array is read twice, not once per element.
    """
    px = F.col(col)
    n = F.size(px).cast("decimal(38,0)")
    total = F.aggregate(px, F.lit(0).cast("decimal(38,0)"),
                        lambda acc, x: acc + x.cast("decimal(38,0)"))
    squares = F.aggregate(px, F.lit(0).cast("decimal(38,0)"),
                          lambda acc, x: acc + x.cast("decimal(38,0)") * x.cast("decimal(38,0)"))
    m2_times_n = n * squares - total * total
    mean = total.cast("double") / n.cast("double")
    return {"n": F.size(px).cast("long"), "mean": mean,
            "var": (m2_times_n.cast("double") / (n * n).cast("double")),
            "min": F.array_min(px), "max": F.array_max(px),
            "m2": m2_times_n.cast("double") / n.cast("double"), "sum": total.cast("double")}


def screen(df: DataFrame, min_var: float = 100.0, max_aspect: float = 3.0):
    """Drop near-flat images (population variance below ``min_var``); flag,
    but keep, images with aspect ratio above ``max_aspect``."""
    m = pixel_moments()
    h, w = F.col("height").cast("double"), F.col("width").cast("double")
    scored = (df.withColumn("variance", m["var"])
                .withColumn("aspect", F.greatest(w / h, h / w))
                .withColumn("aspect_flag", F.col("aspect") > max_aspect))
    kept = scored.filter(F.col("variance") >= min_var)
    report = scored.groupBy(F.when(F.col("variance") >= min_var, "kept")
                            .otherwise("dropped").alias("status"), "label").agg(
        F.count(F.lit(1)).alias("images"))
    return kept, report


def image_stats(df: DataFrame) -> DataFrame:
    m = pixel_moments()
    return df.select("image_path", "label", m["mean"].alias("mean"),
                     F.sqrt(m["var"]).alias("std"), m["min"].cast("int").alias("min"),
                     m["max"].cast("int").alias("max"), F.col("height").cast("int"),
                     F.col("width").cast("int"), m["n"].alias("n_pixels"))


def label_summary(stats: DataFrame) -> DataFrame:
    return stats.groupBy("label").agg(
        F.count(F.lit(1)).alias("images"), F.avg("mean").alias("mean_of_means"),
        F.avg("height").alias("mean_height"), F.avg("width").alias("mean_width"))


def channel_stats(df: DataFrame, scale: float = 255.0, channels: int = 3) -> DataFrame:
    """Corpus-wide mean and sample deviation of intensity / ``scale``.

    Per-image counts, means and squared-deviation sums are combined with the
    parallel (Chan et al.) update, so no pixel is exploded into a row.
    """
    m = pixel_moments()
    per = df.select(m["n"].alias("n"), (m["mean"] / scale).alias("mean"),
                    (m["m2"] / (scale * scale)).alias("m2"))
    tot = per.agg(F.sum("n").alias("N"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n"))
                  .alias("M")).first()
    if not tot["N"]:
        rows = [(c, 0, None, None) for c in range(channels)]
        return df.sparkSession.createDataFrame(rows, "channel int, n long, mean double, "
                                                     "std double")
    grand = float(tot["M"])
    agg = per.agg(F.sum(F.col("m2") + F.col("n") * F.pow(F.col("mean") - grand, 2)).alias("M2"))
    std = F.when(F.lit(tot["N"]) > 1, F.sqrt(F.col("M2") / (F.lit(tot["N"]) - 1)))
    one = agg.select(F.lit(tot["N"]).cast("long").alias("n"), F.lit(grand).alias("mean"),
                     std.alias("std"))
    return one.select(F.explode(F.sequence(F.lit(0), F.lit(channels - 1))).alias("channel"),
                      "n", "mean", "std")


def weighted_average(updates: DataFrame, n: str = "n", values: str = "values",
                     by=()) -> DataFrame:
    """Sample-weighted element-wise mean of parameter vectors:
    sum_i n_i * v_i / sum_i n_i per position (and per ``by`` group)."""
    keys = list(by)
    exploded = updates.select(*keys, F.col(n).cast("double").alias("_n"),
                              F.posexplode(values).alias("position", "_v"))
    return exploded.groupBy(*keys, "position").agg(
        (F.sum(F.col("_n") * F.col("_v")) / F.sum("_n")).alias("value")).select(
        *keys, F.col("position").cast("int"), "value")


def site_mean_vectors(images: DataFrame, site: str = "site") -> DataFrame:
    """Per site: image count and element-wise mean pixel vector."""
    exploded = images.select(site, "image_path", F.posexplode("pixels").alias("pos", "v"))
    per_pos = exploded.groupBy(site, "pos").agg(F.avg(F.col("v").cast("double")).alias("m"))
    counts = images.groupBy(site).agg(F.count(F.lit(1)).alias("n"))
    vec = per_pos.groupBy(site).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "m"))),
                    lambda s: s["m"]).alias("values"))
    return counts.join(vec, site)
