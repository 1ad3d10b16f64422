"""Line dedup: an exact set-similarity join of lines that removes later matches.

A line's tokens are its five-word shingles.  They are put in one order for the whole corpus,
rare ones first.  Lines that are 80 % alike must then share a token among their first fifth,
so only lines that do are compared, if their lengths and the token's places in them still
allow a match.  Comparing the full sets decides.

A line goes when an equal one, or a similar one, comes earlier: in a document with a lesser
id, or further up in its own.  Comparing happens inside the tasks, which pass on only the
lines to remove.  The lines of a frequent token are split into blocks.

Null and empty texts have no lines.  Lines without a letter or digit stay.  Of rows with the
same id and text, each counts as the same document.  Null ids come first.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from ..session import materialize
from . import text as tx
from .labels import BROADCAST_ROWS
from .near_copies import _WORDS, BLOCK, GROUP_ROWS, SHINGLE_WORDS, THRESHOLD

#: Slots of tokens that are counted together, and the part of them that one row holds.
RARITY_BITS, SLICE_BITS = 20, 16
#: Words whose lines are read at once.
AT_ONCE = 100_000

_LINE_WORDS = _WORDS[:10] + b"\n" + _WORDS[11:]


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ codes >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
    return codes ^ codes >> np.uint64(29)


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


class Lines(NamedTuple):
    """Lines with words of some texts: text, number and size of each, and all their tokens in one row."""

    text: np.ndarray
    number: np.ndarray
    size: np.ndarray
    tokens: np.ndarray

    @property
    def nodes(self) -> np.ndarray:
        """One number for each set of tokens."""
        sums = np.add.reduceat(_mixed(self.tokens), _starts(self.size)) if len(self.size) else self.tokens
        return _mixed(sums + self.size.astype(np.uint64)).view(np.int64)


def line_tokens(texts: Iterable[str | None], order: np.ndarray | None = None, wanted: list | None = None):
    """Yield the :class:`Lines` of texts, each with its distinct tokens, rare ones first.

    ``order`` ranks the slots of tokens by their number; without it, tokens come in the order of their
    codes.  ``wanted`` lists the line numbers that are asked for in each text.
    """
    held, size = [], 0
    for text, content in enumerate(texts):
        lines = tx.encode(content).translate(_LINE_WORDS).split(b"\n")
        for number in range(len(lines)) if wanted is None else wanted[text]:
            words = lines[number].split()
            if words:
                held.append((text, number, words))
                size += len(words)
                if size > AT_ONCE:
                    yield _tokens(held, order)
                    held, size = [], 0
    yield _tokens(held, order)


def _runs(codes: np.ndarray):
    """Yield the tokens of one word, two and so on from each word, up to whole shingles."""
    padded, tokens = np.r_[codes, np.zeros(SHINGLE_WORDS, np.uint64)] + np.uint64(1), np.zeros(len(codes), np.uint64)
    for k in range(SHINGLE_WORDS):
        tokens = _mixed(tokens + padded[k:k + len(codes)])
        yield tokens


def _tokens(held: list[tuple[int, int, list[bytes]]], order: np.ndarray | None) -> Lines:
    sizes = np.array([len(words) for *_, words in held], np.int64)
    text, number = (np.array([h[k] for h in held], np.int64) for k in (0, 1))
    codes = tx.word_codes(list(chain.from_iterable(words for *_, words in held)))
    runs = np.maximum(sizes - SHINGLE_WORDS + 1, 1)
    line = np.repeat(np.arange(len(held)), runs)
    at = np.arange(len(line)) + np.repeat(_starts(sizes) - _starts(runs), runs)
    short = []  # a line of fewer words than a shingle is one token
    for words, whole in enumerate(_runs(codes), 1):
        if words < SHINGLE_WORDS:
            few = np.flatnonzero(sizes == words)
            short.append((_starts(runs)[few], whole[_starts(sizes)[few]]))
    tokens = whole[at] if len(at) else np.zeros(0, np.uint64)
    for where, token in short:
        tokens[where] = token
    slot = tokens >> np.uint64(64 - RARITY_BITS)
    if order is not None:
        slot = order[slot.astype(np.int64)]
    # Line, rank of the slot and further bits of the token, in one number that sorts fast.
    place = (line.astype(np.uint64) << np.uint64(44)) | (slot << np.uint64(24)) | (tokens >> np.uint64(40 - RARITY_BITS) & np.uint64(0xFFFFFF))
    sort = np.argsort(place, kind="stable")
    line, tokens = line[sort], tokens[sort]
    kept = np.r_[True, (tokens[1:] != tokens[:-1]) | (line[1:] != line[:-1])][:len(line)]
    return Lines(text, number, np.bincount(line[kept], minlength=len(held)), tokens[kept])


def rarity_order(docs: DataFrame) -> np.ndarray:
    """The rank of each slot of tokens by its occurrences in the whole corpus, rare ones first.

    The table has a fixed size.  It only orders the tokens, so shingles across a line's end may count as well.
    """
    width = 1 << SLICE_BITS

    def count(batches):
        found = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in batches:
            words: list[bytes] = []
            for k, text in enumerate(batch["text"], 1):
                words += tx.encode(text.as_py()).translate(_WORDS).split()
                if len(words) > AT_ONCE or k == len(batch["text"]):
                    *_, tokens = _runs(tx.word_codes(words))
                    found += np.bincount((tokens >> np.uint64(64 - RARITY_BITS)).astype(np.int64), minlength=len(found))
                    words = []
        parts = [p.tobytes() for p in found.reshape(-1, width)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                                         names=["slice", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(width, np.int64)
        for part in rows["counts"]:
            total += np.frombuffer(part, np.int64)
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "counts": [total.tobytes()]})

    schema = "slice int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("slice").applyInPandas(add, schema).collect()
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows)] or [np.zeros(1 << RARITY_BITS, np.int64)])
    order = np.empty(len(counts), np.uint64)
    order[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return order


def read_lines(docs: DataFrame, order: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """One row per line with words: its place, a number for its tokens, and the first tokens."""
    shipped = docs.sparkSession.sparkContext.broadcast(order)

    def read(batches):
        for batch in batches:
            for lines in line_tokens((t.as_py() for t in batch["text"]), shipped.value):
                first = lines.size - np.ceil(threshold * lines.size - 1e-9).astype(np.int64) + 1
                within = np.arange(first.sum()) + np.repeat(_starts(lines.size) - _starts(first), first)
                prefix = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(first)], pa.int32()),
                                                  pa.array(lines.tokens[within].view(np.int64)))
                at = pa.array(lines.text)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(at), batch["text_hash"].take(at), pa.array(lines.number, pa.int32()),
                     pa.array(lines.nodes), pa.array(lines.size, pa.int32()), prefix],
                    names=["doc_id", "text_hash", "line", "node", "size", "prefix"])

    return docs.select("doc_id", "text_hash", "text").mapInArrow(
        read, f"doc_id {dict(docs.dtypes)['doc_id']}, text_hash long, line int, node long, size int, prefix array<long>")


def full_tokens(docs: DataFrame) -> DataFrame:
    """All tokens of the lines that the column ``lines`` asks for: ``node`` and ``tokens``."""
    def read(batches):
        for batch in batches:
            for lines in line_tokens((t.as_py() for t in batch["text"]), None, batch["lines"].to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lines.nodes), pa.array([t.tobytes() for t in np.split(lines.tokens, np.cumsum(lines.size)[:-1])]
                                                     if len(lines.size) else [], pa.binary())], names=["node", "tokens"])

    return docs.select("text", "lines").mapInArrow(read, "node long, tokens binary")


def later_matches(rows: pd.DataFrame, threshold: float) -> list[int]:
    """Lines that resemble an earlier one among the rows of the same ``pair``.

    ``place`` is the token's place among the line's ordered tokens.
    """
    rows = rows.sort_values(["pair", "doc_id", "text_hash", "line", "node"], na_position="first")
    pair, node, size, place, block, crossed = (
        rows[c].tolist() for c in ("pair", "node", "size", "place", "block", "crossed"))
    raw, sets, found, first = rows["tokens"].tolist(), {}, set(), 0

    def tokens(k: int) -> frozenset:
        if k not in sets:
            sets[k] = frozenset(np.frombuffer(raw[k], np.uint64).tolist())
        return sets[k]

    for j in range(len(rows)):
        if pair[j] != pair[first]:
            first = j
            sets.clear()
        if node[j] in found:
            continue
        for i in range(first, j):
            need = threshold / (1 + threshold) * (size[i] + size[j]) - 1e-9
            # Lines that share an earlier token meet there as well, so this one may count as the first.
            if min(size[i] - place[i], size[j] - place[j]) < need or crossed[j] and block[i] == block[j]:
                continue
            if len(tokens(i) & tokens(j)) >= need:
                found.add(node[j])
                break
    return sorted(found)


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Lines to remove: ``doc_id``, ``text_hash`` and the sorted numbers ``removed``.

    Documents (``doc_id``, ``text``) that lose nothing have no row.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    lines = materialize(read_lines(docs, rarity_order(docs), threshold), "lines")
    place = F.struct("doc_id", "text_hash", "line")
    tokens = lines.select("node", "size", F.posexplode("prefix").alias("place", "token"))
    # Tokens in exactly the same lines ask for the same comparisons, so the first of them does for all.
    some = F.shiftright("node", 32)
    shared = (tokens.groupBy("token").agg(F.min("node").alias("a"), F.max("node").alias("b"), F.sum(some).alias("all"),
                                          F.count(F.lit(1)).alias("n"), F.min("place").alias("place")).where("a < b")
              .groupBy("a", "b", "all", "n").agg(F.min(F.struct("place", "token")).alias("first")).select("first.token"))
    shared = materialize(shared, "shared-tokens")
    few = shared.count() <= BROADCAST_ROWS
    members = materialize(tokens.join(F.broadcast(shared) if few else shared, "token").distinct(), "members")

    wanted = members.select("node").distinct()
    firsts = lines.join(wanted, "node").groupBy("node").agg(F.min(place).alias("first")).select("node", "first.*")
    firsts = materialize(firsts, "first-lines")
    asked = firsts.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(F.collect_set("line").alias("lines"))
    few = firsts.count() <= BROADCAST_ROWS
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    full = full_tokens(docs.join(F.broadcast(asked) if few else asked, same))
    full = firsts.join(full.dropDuplicates(["node"]), "node")

    sizes = members.groupBy("token").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    rows = (members.join(sizes, "token").join(full, "node")
            .withColumn("block", F.pmod(F.hash("node"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("crossed", F.col("block") != F.col("other"))
            .withColumn("pair", F.xxhash64("token", F.least("block", "other"), F.greatest("block", "other")))
            .withColumn("group", F.pmod("pair", F.lit(members.count() // GROUP_ROWS + 1))))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"node": pd.Series(later_matches(group, threshold), dtype="int64")})

    similar = rows.groupBy("group").applyInPandas(compare, "node long").distinct().withColumn("similar", F.lit(True))
    copies = (lines.groupBy("node").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
              .join(similar, "node", "left").where("n > 1 or similar"))
    gone = lines.join(copies, "node").where(F.col("similar").isNotNull() | (place > F.col("first")))
    return gone.groupBy("doc_id", "text_hash").agg(F.array_sort(F.array_distinct(F.collect_list("line"))).alias("removed"))


def remove_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without repeated lines; a document that loses all its text goes.

    Columns stay as they are, but for ``text`` and, if there is one, ``n_chars``.
    """
    gone = repeated_lines(docs, threshold).select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("removed").alias("__removed"))
    rows = docs.join(gone, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash")), "left")
    left = F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("__removed", k))
    text = F.when(F.col("__removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    rows = rows.withColumn("text", text).where(F.col("__removed").isNull() | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.char_length("text").cast(dict(docs.dtypes)["n_chars"]))
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns])


ship_by_value(__name__)
