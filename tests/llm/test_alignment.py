"""Alignment of two tokenizers against a plain walk along both id lists."""

import os
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from auditlake.llm import alignment

TEXTS = [None, "", " ", "one", "one", "Hello, world! <|endoftext|> </s> <s>", "日本語 😀 naïve\ncafé\t  x", "a ▁ b",
         "the the the the", "ab" * 3000, "\x00\x1f", "1234567890 " * 5, "🏳️‍🌈🏳️‍🌈", "Straße ﬁ Ⅷ"]


FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
BYTE_LEVEL.encode_special_tokens = True
PIECES = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))


def plain_groups(text, tokenizers):
    """Groups of ids that end where a token of the other list ends as well."""
    if not text:
        return []
    a = BYTE_LEVEL.encode(" " + text, add_special_tokens=False).ids
    b = PIECES.encode(text)
    if any(b"".join(side[i] for i in ids) != (" " + text).encode()
           for side, ids in ((tokenizers.bytes_a, a), (tokenizers.bytes_b, b))):
        return []
    groups, i, j, at_a, at_b, start = [], 0, 0, 0, 0, (0, 0)
    while i < len(a) or j < len(b):
        if at_a <= at_b and i < len(a):
            at_a, i = at_a + len(tokenizers.bytes_a[a[i]]), i + 1
        else:
            at_b, j = at_b + len(tokenizers.bytes_b[b[j]]), j + 1
        if at_a == at_b:
            groups.append((a[start[0]:i], b[start[1]:j]))
            start = (i, j)
    return groups


def plain_rows(texts, tokenizers):
    every = [plain_groups(t, tokenizers) for t in texts]
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in every]
    documents = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    return [(sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(found.values()),
             ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups),
             sum(n for (x, y), n in found.items() if documents[x, y] == most[x]),
             sum(n * documents[pair] for pair, n in found.items())) for groups, found in zip(every, links)]


def test_alignment_matches_a_plain_walk(spark, monkeypatch):
    tokenizers = alignment.read_tokenizers()
    want = plain_rows(TEXTS, tokenizers)
    assert sum(row[0] > 0 for row in want) >= 9
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(TEXTS)], "doc_id long, text string, row string, pair string")

    def found(**limits):
        rows = alignment.align_tokens(docs, tokenizers).withColumn("row", F.monotonically_increasing_id())
        rows = alignment.rate_links(rows.cache(), len(tokenizers.bytes_b), **limits)
        return [tuple(r) for r in rows.orderBy("doc_id").select(*alignment.COUNTS, "groups", "n_best", "count_sum").collect()]

    assert found() == want
    assert found(broadcast_rows=20) == want  # rare pairs are joined by key
    monkeypatch.setattr(alignment, "LISTED_LINKS", 2)
    monkeypatch.setattr(alignment, "BATCH_LETTERS", 5)
    assert found() == want
    assert alignment.align_tokens(docs.limit(0), tokenizers).count() == 0


def test_large_groups_count_every_link():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 5, 40), rng.integers(0, 7, 30)
    cuts_a, cuts_b = np.array([1, 25, 40]), np.array([10, 12, 30])
    want = Counter(int(x) * 7 + int(y) for s, e, u, v in ((0, 1, 0, 10), (1, 25, 10, 12), (25, 40, 12, 30))
                   for x in a[s:e] for y in b[u:v])
    for limit in (10 ** 6, 60, 0):
        alignment.LISTED_LINKS, old = limit, alignment.LISTED_LINKS
        pairs, links = alignment.linked_ids(a, b, cuts_a, cuts_b, 7)
        alignment.LISTED_LINKS = old
        assert dict(zip(pairs.tolist(), links.tolist())) == want


def test_ids_equal_those_of_the_tokenizers_library():
    aligner = alignment.Aligner(alignment.read_tokenizers())
    rng = np.random.default_rng(8)
    parts = ["the", "ing", " ", "  ", "\n", "\t", "é", "日本", "😀", "'s", "'LL", "12", "\u00a0", "\u2028", "\x85", "ß", "aaa", "-", "…", "\u0301"]
    texts = ["".join(rng.choice(parts, rng.integers(1, 30))) for _ in range(3000)] + ["a" * 20_000, " " * 20_000]
    for text in texts:
        assert aligner.a.encode_ordinary(text) == BYTE_LEVEL.encode(text, add_special_tokens=False).ids
