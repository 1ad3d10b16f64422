"""Spelling variants: words that differ by one letter, and the usual form of each.

Words are arranged in a trie by how often they hold each group of letters, one group after
the other.  One changed letter adds one to a group and takes one from another; an added or a
lost letter does only one of both.  So a search walks down the trie with a budget of one
surplus and one deficit, and the words at the leaves are verified.

The trie is cut into cells by the counts of a few large groups.  A word looks for its like
in its own cell and the neighbouring ones.  Crowded cells, and crowds of words that look
into one, are split over several tasks.  A task passes on one row per word, not the pairs.

Counting needs ``doc_id`` and ``text``.  Null and empty texts have no words, and each repeated
row counts again.  A word without a near one is its own root.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from ..session import materialize

#: Shortest word, fewest occurrences, and how much more frequent a word's form must be.
LEAST_LETTERS, LEAST_COUNT, TIMES = 7, 2, 10
#: One in so many pairs of document and word loses a letter.
DAMAGED = 31
#: Letters, most frequent first; dealt over the cells' groups in turn.  All others join the first group.
COMMON = "etaoinsrhldcumfpgwybvkxjqz"
#: Words of a cell on average; words and searches that one task's group holds.
CELL_WORDS, BLOCK, SEARCHES = 10_000, 20_000, 100_000
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 500_000
#: Trie nodes with fewer words are leaves; words of one leaf, and letters, compared at once.
LEAF, AT_ONCE, WIDTH = 24, 200, 32


def damage(doc_id, word: str, one_in: int) -> str:
    """``word``, without one letter if the hash of document and word says so."""
    code = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
    if code % one_in:
        return word
    at = code % len(word)
    return word[:at] + word[at + 1:]


def word_counts(docs: DataFrame, damaged: int | None = DAMAGED) -> DataFrame:
    """``word`` and its occurrences ``n``, for words long and frequent enough.

    Only A-Z become small letters.  With ``damaged``, one in so many words loses a letter,
    the same one throughout a document: misspellings whose right form is known.
    """
    runs = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}")

    def table(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                          names=["word", "n"])

    def count(batches):
        found = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = (text.as_py() or "").encode().lower().decode()
                for word, n in Counter(runs.findall(text)).items():
                    found[damage(doc_id, word, damaged) if damaged else word] += n
                if len(found) > HELD_WORDS:
                    yield table(found)
                    found = Counter()
        yield table(found)

    return (docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word")
            .agg(F.sum("n").alias("n"))
            .where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT)))


def one_edit(a: bytes, b: bytes) -> bool:
    """Whether one letter was added, lost or replaced between ``a`` and ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


class Letters:
    """Words of one byte a letter, as arrays: letter counts, parities, ends and letters."""

    def __init__(self, words: list[str]) -> None:
        self.raw = [w.encode("latin-1") for w in words]
        n = len(words)
        self.size = np.fromiter(map(len, self.raw), np.int64, n)
        codes = np.frombuffer(b"".join(self.raw), np.uint8)
        owner = np.repeat(np.arange(n), self.size)
        counts = np.bincount(owner * 32 + (codes & 31), minlength=n * 32).reshape(n, 32)
        self.odd = ((counts & 1) << np.arange(32)).sum(1).astype(np.uint32)
        self.counts = np.minimum(counts, 30_000).astype(np.int16)
        self.front = np.frombuffer(b"".join(w[:WIDTH].ljust(WIDTH, b"\0") for w in self.raw), np.uint8).reshape(n, WIDTH)
        self.back = np.frombuffer(b"".join(w[:-WIDTH - 1:-1].ljust(WIDTH, b"\0") for w in self.raw), np.uint8).reshape(n, WIDTH)
        self.head = np.ascontiguousarray(self.front[:, :4]).view(np.uint32)[:, 0] & np.uint32(0xFFFFFF)
        self.tail = np.ascontiguousarray(self.back[:, :4]).view(np.uint32)[:, 0] & np.uint32(0xFFFFFF)


def verified(x: Letters, i: np.ndarray, y: Letters, j: np.ndarray) -> np.ndarray:
    """Which pairs of word ``i`` of ``x`` and word ``j`` of ``y`` are one edit apart."""
    longer = np.maximum(x.size[i], y.size[j])
    unlike = x.front[i] != y.front[j]
    differ = unlike.any(1)
    shared = unlike.argmax(1) + (x.back[i] != y.back[j]).argmax(1)
    good = differ & (np.abs(x.size[i] - y.size[j]) <= 1) & (shared >= longer - 1)
    for k in np.flatnonzero(longer > WIDTH):
        good[k] = one_edit(x.raw[i[k]], y.raw[j[k]])
    return good


def near_pairs(x: Letters, y: Letters):
    """Yield arrays ``i, j``: words of ``x`` and words of ``y`` one edit away from them."""
    levels = np.argsort(-y.counts.astype(np.float32).var(0), kind="stable")
    order = np.lexsort(y.counts[:, levels[::-1]].T)
    trie, wanted = y.counts[order][:, levels], x.counts[:, levels]
    odd, head, tail = y.odd[order], y.head[order], y.tail[order]
    # A node: its words, its level, and the searches that reach it with what they spent (1: surplus, 2: deficit).
    nodes = [(0, len(order), 0, np.arange(len(x.raw)), np.zeros(len(x.raw), np.int8))]
    while nodes:
        low, high, level, who, spent = nodes.pop()
        if high - low <= LEAF or level == len(levels):
            for low in range(low, high, AT_ONCE):
                here = slice(low, min(high, low + AT_ONCE))
                ends = (x.head[who, None] == head[here]) | (x.tail[who, None] == tail[here])
                i, j = np.nonzero(ends & (np.bitwise_count(x.odd[who, None] ^ odd[here]) <= 2))
                i, j = who[i], order[here][j]
                good = verified(x, i, y, j)
                yield i[good], j[good]
            continue
        values = trie[low:high, level]
        starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
        mine = wanted[who, level]
        for a, b in zip(starts, [*starts[1:], high - low]):
            gap = mine - values[a]
            cost = np.where(gap > 0, 1, np.where(gap < 0, 2, 0)).astype(np.int8)
            keep = (np.abs(gap) <= 1) & (spent & cost == 0)
            if keep.any():
                nodes.append((low + a, low + b, level + 1, who[keep], (spent | cost)[keep]))


def best_forms(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words of each searching word of a group: how many, and the most frequent one."""
    searching, kept = rows[rows["searches"]], rows[~rows["searches"]]
    words, n = kept["word"].to_numpy(), kept["n"].to_numpy()
    found = list(near_pairs(Letters(searching["word"].tolist()), Letters(words.tolist()))) if len(kept) else []
    i, j = (np.concatenate([np.zeros(0, np.int64), *part]).astype(np.int64) for part in (zip(*found) if found else ([], [])))
    best = pd.DataFrame({"word": searching["word"].to_numpy()[i], "form": words[j], "form_n": n[j]})
    best = best.sort_values(["word", "form_n", "form"], ascending=[True, False, True])
    best["n_near"] = best.groupby("word")["word"].transform("size")
    return best.drop_duplicates("word")[["word", "n_near", "form", "form_n"]]


def _cell(groups: int) -> Column:
    """The cell of a word: how many letters of each group it has, as one number."""
    deal = [COMMON[k::groups] for k in range(groups)]
    sizes = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in deal[1:]]
    first = F.length("word") - sum(sizes, F.lit(0))
    return sum((F.least(size, F.lit(100)).cast("long") * 128 ** k for k, size in enumerate([first, *sizes])), F.lit(0))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and its most frequent near word (``form``, ``form_n``), where it has one.

    ``words`` has distinct words and their counts ``n``.  Of equally frequent near words, the
    first in code-point order counts.
    """
    total, groups = words.count(), 2
    while 5 ** groups * CELL_WORDS < total and groups < 8:
        groups += 1
    steps = [128 ** k for k in range(groups)]
    moves = sorted({0, *steps, *(-s for s in steps), *(s - t for s in steps for t in steps)})

    kept = words.withColumn("cell", _cell(groups))
    searches = kept.withColumn("cell", F.explode(F.array(*[F.col("cell") + F.lit(m) for m in moves])))
    parts = lambda size: F.ceil(F.count(F.lit(1)) / size).cast("long")
    cells = (kept.groupBy("cell").agg(parts(BLOCK).alias("blocks"))
             .join(searches.groupBy("cell").agg(parts(SEARCHES).alias("slices")), "cell"))
    cells = materialize(cells, "word-cells")
    part = lambda count: F.pmod(F.xxhash64("word"), count)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    kept = kept.join(cells, "cell").select("cell", "word", "n", F.lit(False).alias("searches"),
                                           part(F.col("blocks")).alias("block"), every("slices").alias("slice"))
    searches = searches.join(cells, "cell").select("cell", "word", "n", F.lit(True).alias("searches"),
                                                   every("blocks").alias("block"), part(F.col("slices")).alias("slice"))
    found = kept.unionByName(searches).groupBy("cell", "block", "slice").applyInPandas(
        best_forms, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``word`` to ``form`` ends.

    Each form is several times as frequent as its word, so the chains are short.  Each round
    doubles the steps taken.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(after, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                            "forms")


def variant_groups(words: DataFrame) -> DataFrame:
    """``words`` with ``form``, ``root``, ``n_near`` and ``form_n``.

    A word's form is its most frequent near word, if that is at least ten times as frequent;
    words with one root are variants of each other.
    """
    words = materialize(words.select("word", "n"), "words")
    near = materialize(near_words(words), "near-words")
    usual = F.col("form_n") >= TIMES * F.col("n")
    rows = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")), "variants")
    roots = last_forms(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


ship_by_value(__name__)
