"""Spelling variants against a plain search through all words."""

import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np

from auditlake.llm import spelling

DOCS = "doc_id long, text string, word string, n string, form string"


def plain_counts(rows):
    """Occurrences of each word, read letter run by letter run."""
    found = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            code = crc32(f"{doc_id}:{word}".encode())
            if code % 31 == 0:
                word = word[:code % len(word)] + word[code % len(word) + 1:]
            found[word] += 1
    return {w: n for w, n in found.items() if len(w) >= 7 and n >= 2}


def plain_groups(counts):
    """Near words share a text with one letter taken out; each pair is then checked."""
    at = defaultdict(set)
    for word in counts:
        at[word].add(word)
        for k in range(len(word)):
            at[word[:k] + "\0" + word[k + 1:]].add(word)
            at[word[:k] + word[k + 1:]].add(word)
    near = defaultdict(set)
    for key, words in at.items():
        for a in words:
            for b in words:
                if a != b and ("\0" in key or abs(len(a) - len(b)) == 1):
                    near[a].add(b)
    rows = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        rows[word] = (best if best and counts[best] >= 10 * n else None, n, len(near[word]))
    out = {}
    for word, (form, n, n_near) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        out[word] = (form, root, n, n_near, counts[form] if form else None)
    return out


def grouped(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", "y", None) for i, t in rows], DOCS)
    found = spelling.variant_groups(spelling.word_counts(docs)).collect()
    assert len(found) == len({r["word"] for r in found})
    return {r["word"]: tuple(r)[1:] for r in found}


def test_variants_match_a_plain_search(spark, monkeypatch):
    rng = np.random.default_rng(3)
    syllables = ["ther", "ing", "é", "an", "ou", "ß", "ti", "on"]
    words = ["".join(rng.choice(syllables, 4)) for _ in range(150)]
    words += [w[:3] + w[4:] for w in words[:60]] + [w[:2] + "x" + w[2:] for w in words[:60]]
    often = np.where(np.arange(len(words)) < 150, 60, 1)
    rows = [(k, " ".join(rng.choice(words, 200, p=often / often.sum()))) for k in range(80)]
    rows += [(100, None), (101, ""), (102, "a" * 40_000), (103, "a" * 40_001 + " " + "a" * 40_000), (104, "a" * 40_001),
             (105, "ÉCOLIERS écoliers Écoliers ÉCOLIERS"), (105, "ÉCOLIERS écoliers"), (106, "日本語 1234567 seven_letters")]
    want = plain_groups(plain_counts(rows))
    assert sum(form is not None for form, *_ in want.values()) > 10
    assert grouped(spark, rows) == want
    monkeypatch.setattr(spelling, "BLOCK", 40)  # crowded cells and searches are split over tasks
    monkeypatch.setattr(spelling, "SEARCHES", 50)
    monkeypatch.setattr(spelling, "CELL_WORDS", 3)
    assert grouped(spark, rows) == want


def test_forms_are_followed_to_the_last(spark):
    text = " ".join(["lettering"] * 400 + ["letterin"] * 30 + ["lettrin"] * 2)
    found = {r["word"]: r for r in spelling.variant_groups(
        spelling.word_counts(spark.createDataFrame([(1, text)], "doc_id long, text string"), damaged=None)).collect()}
    assert [found[w]["root"] for w in ("lettrin", "letterin", "lettering")] == ["lettering"] * 3
    assert (found["lettrin"]["form"], found["lettrin"]["form_n"]) == ("letterin", 30)


def test_an_empty_table_has_no_words(spark):
    assert grouped(spark, []) == {}
