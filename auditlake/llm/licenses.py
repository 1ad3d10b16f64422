"""Licence scans: exact phrases, then notices with small errors.

Texts are lower-cased and reduced to words.  A few phrases are counted wherever their
words stand side by side.  Longer notices are searched with errors allowed: a notice
with at most ``k`` wrong characters, cut into ``k + 1`` pieces, has one piece without
an error.  So exact pieces point to the places worth a look, and a bounded-error
regular expression verifies each of them and gives span and errors.  Most errors may
lie in the words around a licence's name.  The name itself must be exact, or nearly so
if it is long, since a few letters tell one licence from another.

Null and empty texts have no words, no labels and score 0.  Repeated rows get equal
results.  Overlapping finds of one notice are reported once.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.shipping import ship_by_value
from .text import encode

#: Phrases that count word by word, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Short notices that may be misspelt, and their labels.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "licensed under the apache license": "apache",
    "licensed under the mit license": "mit",
    "released under the mit license": "mit",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "licensed under cc by": "cc-by",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person": "mit",
    "permission to use copy modify and or distribute this software": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: One wrong character is allowed for so many characters of a notice.
CHARS_PER_ERROR = 10
#: Names in the notices that so many errors could turn into another licence's.
NAMES = ("mit", "cc by", "apache", "mozilla", "eclipse")
#: A name of so many characters may have one error.
LONG_NAME = 6

_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32
               for b in range(256))

SCHEMA = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()), T.StructField("first_word", T.LongType()),
        T.StructField("found", T.StringType()), T.StructField("errors", T.IntegerType())])))])


def notice_pattern(notice: str, errors: int) -> str:
    """Expression for a notice with ``errors`` in each part around the name, at most."""
    name = next((n for n in NAMES if f" {n} " in f" {notice} "), None)
    if not name:
        return f"(?b)(?:{notice}){{e<={errors}}}"
    before, _, after = f" {notice} ".partition(f" {name} ")
    own = f"(?: {name} ){{e<=1}}" if len(name) >= LONG_NAME else f" {name} "
    around = [f"(?:{part.strip()}){{e<={errors}}}" if part.strip() else "" for part in (before, after)]
    return f"(?b){around[0]}{own}{around[1]}"


@lru_cache(maxsize=1)
def _matcher():
    """Automaton of the pieces, and a pattern and error bound per notice."""
    pieces, notices = ahocorasick.Automaton(), []
    at: dict[str, list] = {}
    for number, notice in enumerate(NOTICES):
        errors = len(notice) // CHARS_PER_ERROR
        pattern = regex.compile(notice_pattern(notice, errors))
        notices.append((pattern, errors, len(notice)))
        cuts = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
        for a, b in zip(cuts, cuts[1:]):
            at.setdefault(notice[a:b], []).append((number, a))
    for piece, places in at.items():
        pieces.add_word(piece, (len(piece), places))
    pieces.make_automaton()
    return pieces, notices


def phrase_places(words: str) -> list[tuple[int, str]]:
    """Start and label of each phrase in `` word word … ``, overlaps included."""
    found = []
    for phrase, label in PHRASES.items():
        at = words.find(f" {phrase} ")
        while at >= 0:
            found.append((at, label))
            at = words.find(f" {phrase} ", at + 1)
    return found


def fuzzy_notices(words: str) -> list[tuple[str, int, str, int]]:
    """Label, start, text and errors of each notice found with few errors."""
    pieces, notices = _matcher()
    windows: dict[int, list[list[int]]] = {}
    for end, (length, places) in pieces.iter(words):
        for number, offset in places:
            _, errors, size = notices[number]
            start = end + 1 - length - offset
            a, b = max(0, start - errors - 1), start + size + errors + 1
            mine = windows.setdefault(number, [])
            if mine and a <= mine[-1][1]:
                mine[-1][1] = max(mine[-1][1], b)
            else:
                mine.append([a, b])
    labels = list(NOTICES.values())
    return [(labels[number], m.start(), m[0].strip(), sum(m.fuzzy_counts))
            for number, mine in windows.items() for a, b in mine
            for m in notices[number][0].finditer(words, a, b) if sum(m.fuzzy_counts) <= notices[number][1]]


def scan_text(text: str | None) -> tuple:
    """One row of :data:`SCHEMA`."""
    tokens = encode(text).translate(_WORDS).split()
    words = b" ".join([b"", *tokens, b""]).decode("utf-8", "surrogatepass")
    base = phrase_places(words)
    fuzzy = fuzzy_notices(words)
    starts = {at: words.count(" ", 0, at + 1) - 1 for at in {at for at, _ in base}}
    spans = [(label, words.count(" ", 0, at + 1) - 1, found, errors) for label, at, found, errors in fuzzy]
    score = 1.0 if base else max((1 - e / max(len(f), 1) for _, _, f, e in spans), default=0.0)
    join = lambda labels: ",".join(sorted(set(labels)))
    return (len(tokens), len(base), min(starts.values(), default=None), max(starts.values(), default=None),
            join(label for _, label in base), join([label for _, label in base] + [s[0] for s in spans]),
            float(min(max(score, 0.0), 1.0)), spans)


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of :data:`SCHEMA` (replaced if there)."""
    @F.pandas_udf(SCHEMA)
    def scan(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([scan_text(t) for t in texts], columns=SCHEMA.names)
        return out.astype({"first_word": "Int64", "last_word": "Int64"})

    rows = docs.withColumn("__s", scan(F.col(text)))
    return rows.withColumns({n: F.col("__s")[n] for n in SCHEMA.names}).drop("__s")


ship_by_value(__name__)
