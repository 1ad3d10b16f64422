"""N-gram Jaccard join: documents whose five-word shingles are 80 % alike.

Texts with equal shingles are joined by hash.  The others meet in the buckets of a banded
MinHash.  In a bucket, pairs are compared by their MinHash values, a few at a time.  After
each step a pair is dropped when, by Bayes' rule, it hardly can reach the threshold any
more.  The rest are verified on their exact shingles.

Pairs stay inside the tasks.  A task passes on how many links each text has and which
texts they connect, so its result grows with the texts, not with their square.  A large
bucket is split into blocks, and each task compares two blocks.

Words are runs of letters and digits without regard to case.  Texts without words, null ones
included, are like no other.  A shorter text than five words is one shingle.  Repeated
rows are copies of each other, whatever their ids.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.shipping import ship_by_value
from ..session import materialize
from . import text as tx
from .components import connected_components
from .labels import BROADCAST_ROWS

SHINGLE_WORDS, THRESHOLD = 5, 0.8
BANDS, BAND_VALUES = 24, 5
#: A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-4
#: MinHash values compared in one step.
STEP = 20
#: Texts of a bucket that are compared in one piece, and rows in one task's group.
BLOCK, GROUP_ROWS = 1000, 2000

_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32
               for b in range(256))
_SEEDS = np.random.default_rng(9).integers(1, 2 ** 32, (2, BANDS * BAND_VALUES, 1), dtype=np.uint32) | np.uint32(1)

SIGNATURE = T.StructType([
    T.StructField("node", T.LongType()), T.StructField("bands", T.ArrayType(T.IntegerType())),
    T.StructField("sketch", T.BinaryType())])
CODES = T.StructType([T.StructField("node", T.LongType()), T.StructField("codes", T.BinaryType())])


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 32-bit codes of a text's shingles."""
    codes = tx.word_codes(tx.encode(text).translate(_WORDS).split())
    return np.unique((tx.shingle_codes(codes, SHINGLE_WORDS) >> np.uint64(32)).astype(np.uint32))


def min_hashes(codes: np.ndarray) -> np.ndarray:
    out = np.full(_SEEDS.shape[1], 2 ** 32 - 1, np.uint32)
    for k in range(0, len(codes), 1024):
        np.minimum(out, (_SEEDS[0] * codes[None, k:k + 1024] + _SEEDS[1]).min(1), out=out)
    return out


def node_of(codes: np.ndarray) -> int:
    return int.from_bytes(blake2b(codes.tobytes(), digest_size=8).digest(), "little", signed=True)


@F.pandas_udf(SIGNATURE)
def signature(texts: pd.Series) -> pd.DataFrame:
    out = []
    for text in texts:
        codes = shingles(text)
        if not len(codes):
            out.append((None, None, None))
            continue
        values = min_hashes(codes)
        mixed = (values * np.uint32(0x9E3779B1)).reshape(BANDS, BAND_VALUES).astype(np.uint64)
        bands = tx.window_codes(mixed.ravel(), BAND_VALUES)[::BAND_VALUES]
        out.append((node_of(codes), (bands >> np.uint64(32)).astype(np.uint32).view(np.int32),
                    (values * np.uint32(0x85EBCA6B) >> np.uint32(24)).astype(np.uint8).tobytes()))
    # As objects, for next to a null pandas would round the nodes to floats.
    return pd.DataFrame(out, columns=SIGNATURE.names, dtype=object).astype({"node": "Int64"})


@F.pandas_udf(CODES)
def exact_codes(texts: pd.Series) -> pd.DataFrame:
    found = [shingles(t) for t in texts]
    return pd.DataFrame({"node": [node_of(c) for c in found], "codes": [c.tobytes() for c in found]})


def least_agreement(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """Fewest equal values after each step with which a pair may still go on.

    All likenesses are equally probable beforehand.
    """
    s = (np.arange(2000) + 0.5) / 2000
    out = []
    for n in range(STEP, BANDS * BAND_VALUES + 1, STEP):
        for m in range(n + 1):
            p = np.exp(m * np.log(s) + (n - m) * np.log(1 - s) - n * np.log(n / (n + 1)))
            if p[s >= threshold].sum() >= tolerance * p.sum():
                break
        out.append(m)
    return out


def compare_bucket(band: int, rows: pd.DataFrame, least: list[int], threshold: float) -> list[tuple]:
    """Links of one bucket's texts: ``(node, root, links)`` for each that has any.

    ``rows`` are of one block, or of two whose texts are compared across.  A pair counts
    in the first bucket that it shares.
    """
    sketches = np.stack([np.frombuffer(s, np.uint8) for s in rows["sketch"]])
    bands = np.stack(rows["bands"].to_numpy())[:, :band]
    codes = [np.frombuffer(c, np.uint32) for c in rows["codes"]]
    sizes, block = np.array([len(c) for c in codes]), rows["block"].to_numpy()
    two = len(np.unique(rows["pair"])) == 1 and rows["crossed"].iloc[0]
    root, links = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    for i in range(len(rows) - 1):
        others = np.arange(i + 1, len(rows))
        if two:
            others = others[block[others] != block[i]]
        low, high = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[low >= threshold * high]
        equal = np.zeros(len(others), np.int64)
        for k, need in enumerate(least):
            part = slice(k * STEP, (k + 1) * STEP)
            equal += (sketches[others, part] == sketches[i, part]).sum(1)
            others, equal = others[equal >= need], equal[equal >= need]
        others = others[~(bands[others] == bands[i]).any(1)]
        if not len(others):
            continue
        ends = np.cumsum(sizes[others])
        at = np.searchsorted(codes[i], every := np.concatenate([codes[j] for j in others]))
        found = np.r_[0, np.cumsum(codes[i][np.minimum(at, sizes[i] - 1)] == every)]
        common = found[ends] - found[ends - sizes[others]]
        others = others[common >= threshold * (sizes[others] + sizes[i] - common) - 1e-9]
        links[i] += len(others)
        links[others] += 1
        joined = np.isin(root, root[np.r_[i, others]])
        root[joined] = root[joined].min()
    nodes = rows["node"].to_numpy()
    return [(nodes[i], nodes[root[i]], links[i]) for i in np.flatnonzero(links)]


def near_copy_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The class of near copies of each document (``doc_id``, ``text``).

    ``class_id`` is the least id in the class.  ``n_links`` counts the different texts that
    are alike enough, ``n_copies`` the other documents with the same shingles.  ``root``
    tells classes apart whatever their documents' ids; without words it is null.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = materialize(docs.withColumn("s", signature("text")).select("doc_id", "text_hash", "s.*"), "signatures")
    texts = signed.where("node is not null").groupBy("node").agg(
        F.min("text_hash").alias("text_hash"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    buckets = texts.select("node", F.posexplode("bands").alias("band", "value"))
    shared = buckets.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = materialize(buckets.join(shared, ["band", "value"]), "buckets")

    wanted = members.select("node").distinct().join(texts, "node")
    hashes = wanted.select("text_hash")
    n_members, few = members.count(), wanted.count() <= BROADCAST_ROWS
    codes = (docs.join(F.broadcast(hashes) if few else hashes, "text_hash").dropDuplicates(["text_hash"])
             .select(exact_codes("text").alias("c")).select("c.*"))
    rows = members.join(wanted.join(codes, "node").drop("text_hash"), "node")

    # A row goes to each pair of blocks that has its own.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    rows = (rows.withColumn("block", F.pmod(F.hash("node"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("crossed", F.col("block") != F.col("other"))
            .withColumn("pair", F.xxhash64("band", "value", F.least("block", "other"), F.greatest("block", "other")))
            .withColumn("group", F.pmod("pair", F.lit(n_members // GROUP_ROWS + 1))))
    least = least_agreement(threshold)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, part in group.groupby("pair", sort=False):
            out += compare_bucket(int(part["band"].iloc[0]), part, least, threshold)
        return pd.DataFrame(out, columns=["node", "root", "links"]).astype("int64")

    found = materialize(rows.groupBy("group").applyInPandas(compare, "node long, root long, links long"), "links")
    roots = connected_components(found.select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    classes = (signed.groupBy("node").agg(F.min("doc_id").alias("least_id"), (F.count(F.lit(1)) - 1).alias("n_copies"))
               .where("node is not null").join(roots, "node", "left").join(links, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    ids = classes.groupBy("root").agg(F.min("least_id").alias("class_id"))
    classes = classes.join(ids, "root").select("node", "root", "class_id", "n_links", "n_copies")
    return signed.join(classes, "node", "left").select(
        "doc_id", "text_hash", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(0)).alias("n_copies"),
        "root")


def keep_one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each class: the one with the least id, null ones last.

    Of several texts under that id, one with the least hash stays.  Documents without
    words all stay, but rows repeated with id and text become one.
    """
    classes, alone = near_copy_classes(docs, threshold), F.col("root").isNull()
    kept = (classes.groupBy("root", F.when(alone, F.col("doc_id")).alias("own_id"),
                            F.when(alone, F.col("text_hash")).alias("own_hash"))
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("least"))
            .select(F.col("least.doc_id").alias("__id"), F.col("least.text_hash").alias("__hash")))
    rows = docs.withColumn("__text_hash", F.xxhash64("text"))
    on = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash"))
    return (rows.join(kept, on).dropDuplicates(["doc_id", "__text_hash"])
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


ship_by_value(__name__)
