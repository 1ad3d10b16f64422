"""Per-site and private training on the curated x-ray corpus, and the image
transforms that prepare network inputs.

Images are reduced to a small feature vector (block means of the greyscale
pixels on an 8 x 8 grid, standardised with training statistics); a linear
head is trained per site with federated averaging, optionally with clipped,
noised gradients.  Training sites are the uniform or label-skewed shards of
the training split; the test split is the holdout.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.functions.shipping import ship_by_value
from auditlake.operators import central, metrics, privacy, sites, splits
from auditlake.plans import xray
from auditlake.session import materialize, run_folder

GRID = 8


def pooled_features(images: DataFrame, grid: int = GRID) -> DataFrame:
    """Block means of each image on a ``grid`` x ``grid`` layout, scaled to
    0-1, as ``x`` array<double> (position = row-major block index)."""
    px = images.select("image_path", "height", "width",
                       F.posexplode("pixels").alias("i", "v"))
    block = (F.floor(F.floor(F.col("i") / F.col("width")) * grid / F.col("height")) * grid
             + F.floor((F.col("i") % F.col("width")) * grid / F.col("width"))).cast("int")
    means = px.groupBy("image_path", block.alias("b")).agg((F.avg("v") / 255.0).alias("m"))
    return means.groupBy("image_path").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("b", "m"))), lambda s: s["m"])
        .alias("x"))


#: Rounds of federated averaging until the shared head has settled.
ROUNDS = 50
#: Label-skew shard columns and their Dirichlet alpha; a lower one is more skewed.
SKEW_SHARDS = {"skew_shard_high": 0.1, "skew_shard_medium": 0.5, "skew_shard_low": 1.0}


def feature_table(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Screened images with label ``y``, split, site and features ``x``, standardised on the
    training images; written once so every step reads a short plan."""
    split = xray.split_table(spark, folder, seed)
    table = split.join(pooled_features(xray.curated(spark, folder)["screened"]), "image_path")
    dim = GRID * GRID
    stats = (table.filter(F.col("split") == "train")
                  .select(F.posexplode("x").alias("j", "v")).groupBy("j")
                  .agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s"))
                  .orderBy("j").collect())
    mean = [r["m"] for r in stats] or [0.0] * dim
    std = [r["s"] if r["s"] else 1.0 for r in stats] or [1.0] * dim
    m_arr = F.array(*[F.lit(float(v)) for v in mean])
    s_arr = F.array(*[F.lit(float(v)) for v in std])
    scaled = table.withColumn("x", F.zip_with(F.zip_with("x", m_arr, lambda a, b: a - b),
                                              s_arr, lambda a, b: a / b))
    return materialize(scaled.select("image_path", F.col("label").alias("y"), "split", "site", "x"), "xray-features")


def training_table(spark: SparkSession, folder: str, n_sites: int = 5, seed: int = 42,
                   skews: dict[str, float] | None = None) -> DataFrame:
    """The feature table with the training images' uniform shard, and a label-skew shard for
    each column of ``skews``."""
    table = feature_table(spark, folder, seed)
    train = table.filter(F.col("split") == "train")
    shards = {"uniform_shard": splits.uniform_shards(train.select("image_path"), "image_path", n_sites, seed)}
    for name, alpha in (skews or {}).items():
        shards[name] = xray.label_skew_shards(train.select("image_path", F.col("y").alias("label")), "image_path",
                                              "label", n_sites, alpha, 4, seed)
    for name, rows in shards.items():
        table = table.join(rows.select("image_path", F.col("shard").cast("string").alias(name)), "image_path", "left")
    return materialize(table, "xray-training-table")


def _evaluate(holdout: DataFrame, weights: dict) -> DataFrame:
    scores = sites.score_rows(holdout, weights, "image_path")
    auc = metrics.ranking_metrics(metrics.score_counts(scores, ["model"]), ["model"])
    return auc.join(sites.log_loss_by_model(scores), "model")


def _train_and_evaluate(table: DataFrame, cfg: sites.Config, local_epochs: int, seed: int | None) -> list[tuple]:
    """(round, holdout loss, holdout AUC) of each round; the weights of all rounds score the holdout in one pass."""
    rounds = {}

    def keep(rnd, glob, active):
        rounds[str(rnd)] = glob[cfg.name]

    sites.train(table.filter(F.col("split") == "train"), [cfg], GRID * GRID, local_epochs, seed=seed, on_round=keep)
    if not rounds:
        return []
    scored = _evaluate(table.filter(F.col("split") == "test"), rounds).collect()
    return sorted((int(r["model"]), r["loss"], r["auc"]) for r in scored)


def site_federated_training(spark: SparkSession, folder: str, rounds: int = ROUNDS,
                            local_epochs: int = 3, seed: int = 42) -> DataFrame:
    """Per-round holdout loss and AUC of federated averaging over the
    uniform shards."""
    table = training_table(spark, folder, seed=seed)
    cfg = sites.Config("federated", "uniform_shard", rounds)
    log = [(rnd, cfg.name, loss, auc) for rnd, loss, auc in _train_and_evaluate(table, cfg, local_epochs, seed)]
    return spark.createDataFrame(log, "round int, config string, holdout_loss double, "
                                      "holdout_auc double")


def private_gradient_sum(spark: SparkSession, folder: str, clip: float = 1.0,
                         sigma: float = 1.0, seed: int | None = None) -> DataFrame:
    """Clipped per-image gradients of the zero-initialised head, summed per
    training site, with Gaussian noise sigma * clip per coordinate."""
    table = training_table(spark, folder)
    train = table.filter(F.col("split") == "train")
    weights = [0.0] * (GRID * GRID + 1)
    return sites.private_gradient_sum(train, weights, "uniform_shard", clip, sigma, seed)


def private_site_training(spark: SparkSession, folder: str, epsilon: float = 8.0,
                          delta: float = 1e-5, rounds: int = ROUNDS, local_epochs: int = 3,
                          clip: float = 1.0, seed: int | None = None) -> DataFrame:
    """Per-round holdout AUC of private federated training with a privacy
    ledger: the (epsilon, delta) spent after each round at the calibrated
    noise multiplier, composed over all steps so far."""
    table = training_table(spark, folder)
    cfg = sites.Config("private", "uniform_shard", rounds, epsilon, delta, clip)
    log = [(rnd, loss, auc, float(cfg.sigma), float(sites.gaussian_epsilon(cfg.sigma, rnd * local_epochs, delta)), delta)
           for rnd, loss, auc in _train_and_evaluate(table, cfg, local_epochs, seed)]
    return spark.createDataFrame(log, "round int, holdout_loss double, holdout_auc double, "
                                      "noise_multiplier double, epsilon_spent double, "
                                      "delta double")


SWEEP_EPSILONS = [1.0, 2.0, 4.0, 8.0, math.inf]
SWEEP_ROUNDS = [5, 10, 20, ROUNDS]
SWEEP_SHARDINGS = {"uniform": "uniform_shard",
                   **{f"label_skew_{alpha}": column for column, alpha in SKEW_SHARDS.items()}}


def privacy_training_sweep(spark: SparkSession, folder: str, local_epochs: int = 3,
                           seed: int | None = 42) -> DataFrame:
    """Holdout AUC for every (epsilon, rounds, sharding) combination; all
    configurations share each distributed gradient pass."""
    table = training_table(spark, folder, skews=SKEW_SHARDS)
    train = table.filter(F.col("split") == "train")
    holdout = table.filter(F.col("split") == "test")
    configs, meta = [], {}
    for eps in SWEEP_EPSILONS:
        for r in SWEEP_ROUNDS:
            for shard_name, col in SWEEP_SHARDINGS.items():
                name = f"eps={eps}|rounds={r}|{shard_name}"
                configs.append(sites.Config(name, col, r, eps))
                meta[name] = (eps, r, shard_name)
    final = sites.train(train, configs, GRID * GRID, local_epochs, seed=seed)
    ev = _evaluate(holdout, final).collect()
    rows = [(None if math.isinf(meta[r["model"]][0]) else meta[r["model"]][0],
             meta[r["model"]][1], meta[r["model"]][2], r["auc"], r["loss"]) for r in ev]
    return spark.createDataFrame(rows, "epsilon double, rounds int, sharding string, "
                                       "holdout_auc double, holdout_loss double")


def xray_central_training(spark: SparkSession, folder: str, epochs: int = 50, patience: int = 10) -> DataFrame:
    """One linear classifier on the training images of all sites: the history of its epochs.

    The best epoch's parameters are written, read again and used to score the test images; the
    scores and the history are written beside them.
    """
    table = feature_table(spark, folder)
    fitted = central.fit_head(table, GRID * GRID, epochs, patience)
    base = run_folder(spark, "xray-central-training")
    spark.createDataFrame([(fitted.best_epoch, fitted.weights)], "epoch int, weights array<double>").write.parquet(base + "/parameters")
    saved = spark.read.parquet(base + "/parameters").first()["weights"]
    test = table.filter(F.col("split") == "test")
    sites.score_rows(test, {"central": saved}, "image_path").drop("model").write.parquet(base + "/test_scores")
    fitted.history.write.parquet(base + "/history")
    return spark.read.parquet(base + "/history")


def site_privacy_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The noise that each site needs to train within the privacy budget, and what each round spends."""
    images = xray.curated(spark, folder)["screened"]
    return privacy.privacy_ledger(images.groupBy("site").agg(F.count(F.lit(1)).alias("n")))


# ------------------------------------------------------------- transforms

IMAGE_SIZE = 224
# Per-channel normalisation constants (ImageNet statistics) used by the
# pretrained backbones the inputs are prepared for.
NORMALIZE_MEAN = [0.485, 0.456, 0.406]
NORMALIZE_STD = [0.229, 0.224, 0.225]


def _resize(img: np.ndarray, h: int, w: int) -> np.ndarray:
    """Bilinear resize of a 2-D array."""
    ys = np.linspace(0, img.shape[0] - 1, h)
    xs = np.linspace(0, img.shape[1] - 1, w)
    y0, x0 = np.floor(ys).astype(int), np.floor(xs).astype(int)
    y1, x1 = np.minimum(y0 + 1, img.shape[0] - 1), np.minimum(x0 + 1, img.shape[1] - 1)
    wy, wx = (ys - y0)[:, None], (xs - x0)[None, :]
    top = img[y0][:, x0] * (1 - wx) + img[y0][:, x1] * wx
    bottom = img[y1][:, x0] * (1 - wx) + img[y1][:, x1] * wx
    return top * (1 - wy) + bottom * wy


def _rotate(img: np.ndarray, degrees: float) -> np.ndarray:
    """Nearest-neighbour rotation about the centre; outside pixels are 0."""
    h, w = img.shape
    t = math.radians(degrees)
    yy, xx = np.mgrid[0:h, 0:w]
    cy, cx = (h - 1) / 2, (w - 1) / 2
    sy = np.rint(cy + (yy - cy) * math.cos(t) - (xx - cx) * math.sin(t)).astype(int)
    sx = np.rint(cx + (yy - cy) * math.sin(t) + (xx - cx) * math.cos(t)).astype(int)
    ok = (sy >= 0) & (sy < h) & (sx >= 0) & (sx < w)
    out = np.zeros_like(img)
    out[ok] = img[sy[ok], sx[ok]]
    return out


def transform_image(pixels, height: int, width: int, train: bool, rng,
                    size: int = IMAGE_SIZE) -> np.ndarray:
    """One image to a normalised (3, size, size) float array.

    Evaluation images are resized to ``size``.  Training images are resized
    to ``size + 20``, randomly cropped, flipped with p = 0.5, rotated by up
    to 10 degrees and jittered in brightness and contrast by up to 0.2.
    """
    img = np.asarray(pixels, dtype=float).reshape(height, width) / 255.0
    if train:
        big = _resize(img, size + 20, size + 20)
        top, left = rng.integers(0, 21), rng.integers(0, 21)
        img = big[top:top + size, left:left + size]
        if rng.random() < 0.5:
            img = img[:, ::-1]
        img = _rotate(img, rng.uniform(-10, 10))
        img = img * rng.uniform(0.8, 1.2)
        mean = img.mean()
        img = np.clip((img - mean) * rng.uniform(0.8, 1.2) + mean, 0.0, 1.0)
    else:
        img = _resize(img, size, size)
    chans = [(img - m) / s for m, s in zip(NORMALIZE_MEAN, NORMALIZE_STD)]
    return np.stack(chans).astype(np.float32)


def _transform_batches(batches, seed: int, size: int, keep_tensor: bool):
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            key = zlib.crc32(row.image_path.encode("utf-8"))
            rng = np.random.default_rng([seed, key])
            t = transform_image(row.pixels, int(row.height), int(row.width),
                                row.split == "train", rng, size)
            rec = {"image_path": row.image_path, "split": row.split,
                   "augmented": row.split == "train", "channels": 3, "height": size,
                   "width": size}
            for c in range(3):
                rec[f"mean_{c}"] = float(t[c].mean())
                rec[f"std_{c}"] = float(t[c].std())
            if keep_tensor:
                rec["tensor"] = t.ravel().tolist()
            out.append(rec)
        yield pd.DataFrame(out)


def transform_images(images: DataFrame, seed: int = 42, size: int = IMAGE_SIZE,
                     keep_tensor: bool = True) -> DataFrame:
    """Network inputs per image, computed with NumPy inside Spark tasks."""
    fields = [T.StructField("image_path", T.StringType()), T.StructField("split", T.StringType()),
              T.StructField("augmented", T.BooleanType()), T.StructField("channels", T.IntegerType()),
              T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType())]
    for c in range(3):
        fields += [T.StructField(f"mean_{c}", T.DoubleType()),
                   T.StructField(f"std_{c}", T.DoubleType())]
    if keep_tensor:
        fields.append(T.StructField("tensor", T.ArrayType(T.FloatType())))
    return images.select("image_path", "split", "height", "width", "pixels").mapInPandas(
        lambda it: _transform_batches(it, seed, size, keep_tensor), T.StructType(fields))


def xray_transforms(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Per image: split, whether it was augmented, output shape and the
    per-channel mean and deviation of the normalised tensor."""
    screened = xray.curated(spark, folder)["screened"]
    split = xray.split_table(spark, folder, seed).select("image_path", "split")
    return transform_images(screened.join(split, "image_path"), seed, keep_tensor=False)


ship_by_value(__name__)
