"""Cross-tokenizer alignment: which tokens of two tokenizers cover the same text.

Both tokenizers cut the same bytes.  A dictionary per tokenizer leads from each place where a
token ends to the token's number.  Places that both dictionaries hold cut the two id lists
into groups, and each pair of tokens of a group is a link.  How many documents link two ids
tells which id of the other vocabulary stands for one of this.

The first tokenizer is a byte-level one that sees a space before the text, the second a
SentencePiece model that adds this space itself.  Null and empty texts have no tokens, nor
have texts that either tokenizer changes, as their places can't be compared.  Special tokens'
names within a text are plain text.  Repeated rows count as documents of their own.
"""

from __future__ import annotations

import json
import os
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.shipping import ship_by_value
from ..session import materialize
from .labels import BROADCAST_ROWS

#: Letters encoded at once, and links of one group that are listed one by one.
BATCH_LETTERS, LISTED_LINKS = 1_000_000, 1_000_000

#: Where byte-level vocabularies of this kind cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
SCHEMA = T.StructType([*(T.StructField(n, T.LongType()) for n in COUNTS), T.StructField("groups", T.StringType()),
                       T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("links", T.ArrayType(T.LongType()))])


class Tokenizers(NamedTuple):
    """Merge ranks of the first, the second's file, the bytes of each id, and what a process built from them."""

    ranks: dict[bytes, int]
    pieces: bytes
    bytes_a: list[bytes]
    bytes_b: list[bytes]
    built: dict


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable characters stand for themselves, the other bytes for the characters from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def read_tokenizers(byte_level_file: str | None = None, piece_file: str | None = None) -> Tokenizers:
    """Both vocabularies; the files default to those in the folder that TOKENIZER_DIR names.

    An id of the byte-level vocabulary must be its entry's merge rank, as when entries are
    numbered while they are learnt.
    """
    from sentencepiece import SentencePieceProcessor

    default = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(byte_level_file or default("byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = json.load(file)
    with open(piece_file or default("piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    alphabet, entries = byte_alphabet(), byte_level["model"]["vocab"]
    special = {t["id"] for t in byte_level["added_tokens"]}
    merged = [entries["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in byte_level["model"]["merges"]]
    if merged != sorted(merged) or not byte_level["pre_tokenizer"].get("use_regex"):
        raise ValueError("the ids of this byte-level vocabulary are not its merge ranks, or it splits texts in another way")
    bytes_a = [b""] * (max(entries.values()) + 1)
    for entry, i in entries.items():
        bytes_a[i] = bytes(alphabet[c] for c in entry)
    ranks = {entry: i for i, entry in enumerate(bytes_a) if i not in special}
    model = SentencePieceProcessor(model_proto=pieces)
    names = map(model.id_to_piece, range(model.get_piece_size()))
    bytes_b = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
               for i, name in enumerate(names)]
    return Tokenizers(ranks, pieces, bytes_a, bytes_b, {})


class Aligner:
    """Encodes texts with both tokenizers and groups their tokens."""

    def __init__(self, files: Tokenizers) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        self.a = Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=files.ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=files.pieces)
        self.bytes_a, self.bytes_b = files.bytes_a, files.bytes_b
        self.sizes_a, self.sizes_b = list(map(len, files.bytes_a)), list(map(len, files.bytes_b))
        self.names = [f"{i}{mark}" for side, marks in ((files.bytes_a, ",|"), (files.bytes_b, ",;"))
                      for i in range(len(side)) for mark in marks]

    def encode(self, texts: list[str]):
        """Ids of both tokenizers for each text; none if their bytes aren't those of the text."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            a, whole = self.a.encode_ordinary(" " + text), b" " + text.encode()
            same = text and whole == b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b))
            yield (a, b) if same else ([], [])

    def align(self, a: list[int], b: list[int]) -> tuple:
        """One row of :data:`SCHEMA` for the ids of a text."""
        if not a:
            return 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        cuts_a, cuts_b = common_cuts(a, b, self.sizes_a, self.sizes_b)
        a, b = np.array(a), np.array(b)
        pairs, links = linked_ids(a, b, cuts_a, cuts_b, len(self.bytes_b))
        return len(a), len(b), len(cuts_a), int(links.sum()), self.write(a, b, cuts_a, cuts_b), pairs, links

    def write(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> str:
        """The groups as ``a1,a2|b1;a3|b2,b3``."""
        last_a, last_b = np.zeros(len(a), int), np.zeros(len(b), int)
        last_a[cuts_a - 1] = last_b[cuts_b - 1] = 1
        out = np.empty(len(a) + len(b), int)
        before_a, before_b = np.r_[0, cuts_b[:-1]], cuts_a
        out[np.arange(len(a)) + np.repeat(before_a, np.diff(cuts_a, prepend=0))] = 2 * a + last_a
        out[np.arange(len(b)) + np.repeat(before_b, np.diff(cuts_b, prepend=0))] = 2 * (len(self.bytes_a) + b) + last_b
        return "".join(map(self.names.__getitem__, out.tolist()))[:-1]


def common_cuts(a: list[int], b: list[int], sizes_a: list[int], sizes_b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each list end at or before each place where both lists have an end."""
    ends_a = dict(zip(accumulate(map(sizes_a.__getitem__, a)), count(1)))
    ends_b = dict(zip(accumulate(map(sizes_b.__getitem__, b)), count(1)))
    common = sorted(ends_a.keys() & ends_b.keys())
    return np.array(list(map(ends_a.get, common))), np.array(list(map(ends_b.get, common)))


def linked_ids(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, size_b: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked id pairs, as ``a * size_b + b``, and the number of links of each.

    Each group's slices are multiplied out.  In a very large group, only its distinct ids are.
    """
    wide, high = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    large = wide * high > LISTED_LINKS
    found, links = [], []
    for g in np.flatnonzero(large):
        ids_a, times_a = np.unique(a[cuts_a[g] - wide[g]:cuts_a[g]], return_counts=True)
        ids_b, times_b = np.unique(b[cuts_b[g] - high[g]:cuts_b[g]], return_counts=True)
        found.append(np.add.outer(ids_a * size_b, ids_b).ravel())
        links.append(np.multiply.outer(times_a, times_b).ravel())
    times = np.repeat(np.where(large, 0, high), wide)
    first_b = np.repeat(np.repeat(cuts_b - high, wide), times)
    within = np.arange(len(first_b)) - np.repeat(np.cumsum(times) - times, times)
    pairs, n = np.unique(np.repeat(a, times) * size_b + b[first_b + within], return_counts=True)
    if found:
        pairs, inverse = np.unique(np.concatenate([pairs, *found]), return_inverse=True)
        n = np.bincount(inverse, np.concatenate([n, *links])).astype(np.int64)
    return pairs, n


def align_tokens(docs: DataFrame, tokenizers: Tokenizers, text: str = "text") -> DataFrame:
    """``docs`` with the columns of :data:`SCHEMA` (replaced if there) in place of the text.

    ``groups`` lists the ids of both tokenizers group by group; ``pairs`` are the distinct linked
    ids, as one number each, and ``links`` how often the text links them.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizers._asdict())
    kept = [f for f in docs.schema.fields if f.name not in {text, *SCHEMA.names}]

    def align(batches):
        files = shipped.value
        if "aligner" not in files["built"]:  # the broadcast value outlives the task in a Python worker
            files["built"]["aligner"] = Aligner(Tokenizers(**files))
        aligner = files["built"]["aligner"]
        for batch in batches:
            texts = [t or "" for t in batch[text].to_pylist()]
            parts = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts))) // BATCH_LETTERS
            bounds = np.r_[np.flatnonzero(np.diff(parts, prepend=-1)), len(texts)]
            for low, high in zip(bounds, bounds[1:]):
                rows = [aligner.align(a, b) for a, b in aligner.encode(texts[low:high])]
                *plain, pairs, links = zip(*rows)
                offsets = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                columns = [pa.array(c, pa.string() if k == 4 else pa.int64()) for k, c in enumerate(plain)]
                columns += [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(c).astype(np.int64))) for c in (pairs, links)]
                yield pa.RecordBatch.from_arrays([batch[f.name].slice(low, high - low) for f in kept] + columns,
                                                 names=[f.name for f in kept] + SCHEMA.names)

    return docs.select(*(F.col(f"`{f.name}`") for f in kept), text).mapInArrow(align, T.StructType(kept + SCHEMA.fields))


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """``pair``, the documents ``n`` that link it, and whether that is the most of its first id (``best``)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts.withColumn("a", F.expr(f"pair div {size_b}")), "pair-counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))  # one row for each id of the vocabulary
    return counts.join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame, size_b: int, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Stored rows of :func:`align_tokens` with ``n_best`` and ``count_sum``, without their pairs.

    ``n_best`` counts the links whose pair is the most frequent one of its first id, and
    ``count_sum`` adds up the documents of every link's pair.  ``aligned`` needs a column ``row``
    that tells its rows apart.  Frequent pairs are broadcast: at most ``broadcast_rows`` can be
    that frequent.  The rare ones are joined by key, where none can be skewed.
    """
    counts = pair_counts(aligned, size_b)
    size = counts.agg(F.count(F.lit(1)).alias("pairs"), F.sum("n").alias("n")).first()
    least = 0 if size["pairs"] <= broadcast_rows else size["n"] // broadcast_rows
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("l")).select(
        "row", F.col("l.pairs").alias("pair"), F.col("l.links").alias("links"))
    rated = links.join(F.broadcast(counts.where(F.col("n") > least)), "pair", "left" if least else "inner")
    if least:
        rare = rated.where("n is null").select("row", "pair", "links").join(counts.where(F.col("n") <= least), "pair")
        rated = rated.where("n is not null").unionByName(rare)
    sums = rated.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("links") * F.col("n")).alias("count_sum"))
    none = F.lit(0).cast("long")
    return (aligned.drop("pairs", "links", "n_best", "count_sum").join(sums, "row", "left")
            .withColumns({c: F.coalesce(c, none) for c in ("n_best", "count_sum")}).drop("row"))


ship_by_value(__name__)
