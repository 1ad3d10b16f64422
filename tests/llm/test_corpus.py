"""The corpus operators against plain computations on small made-up rows."""

import hashlib
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from auditlake.llm import (fingerprints, html_text, licenses, line_dedup, mixing, near_copies, pieces,
                           quality_rules, quality_trees, text, toxicity)

WORDS = ("river stone light market garden winter letter window bridge paper music silver forest doctor "
         "island summer travel kitchen corner basket yellow morning engine captain").split()
DOCS = "doc_id long, text string, lang string, source string, score string, label string, node string"


def prose(seed: int, n: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def documents(spark, texts, ids=None, source="a"):
    """Documents whose further columns have names that the operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", source, "x", None, "y") for i, t in zip(ids, texts)], DOCS)


#: Null, empty, blank, very long, repeated and odd texts.
ODD = [None, "", " \n\t", "one", "one", "ab " * 40_000, prose(1), prose(1), "日本語 😀\nｘ", "\x00\x1f|#"]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


# ---- counts ---------------------------------------------------------------------------------

def test_repeated_words_match_a_plain_count():
    rng = np.random.default_rng(4)
    for _ in range(40):
        words = [str(w).encode() for w in rng.integers(0, 3, rng.integers(0, 60))]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        want = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        assert text.repeated_words(text.word_codes(words)) == len(want)


def test_quality_rules_count_and_decide(spark):
    good = [prose(k) for k in range(40)]
    bad = [re.sub(" ", "### | ", prose(k)) for k in range(40, 80)]
    docs = documents(spark, good + bad + ODD)
    marked = labels(spark, [(k, int(k < 40), 0) for k in range(80)] + [(None, 1, 0), (3, None, 0)])
    model = quality_rules.fit_quality(docs, marked)
    rows = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(docs, model).collect()}
    assert len(rows) == 80 + len(ODD)
    assert all(rows[k]["kept"] == (k < 40) for k in range(80))
    for k, t in enumerate(ODD):
        r, words = rows[80 + k], re.findall(r"[^\x20\x09-\x0D]+", t or "")
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", t or ""))
        assert r["base_failed"] == (len(words) < 20 or t == ODD[5])


def test_quality_trees_learn_and_handle_odd_texts(spark):
    docs = documents(spark, [prose(k) if k % 2 else prose(k).upper() + "!!" for k in range(120)] + ODD)
    marked = labels(spark, [(k, k % 2, 0) for k in range(80)])
    model = quality_trees.fit_quality_trees(docs, marked)
    rows = {r["doc_id"]: r["score"] for r in quality_trees.score_quality(docs, model).collect()}
    assert all((rows[k] > 0.5) == bool(k % 2) for k in range(80, 120))
    assert all(0 <= s <= 1 for s in rows.values()) and rows[123] == rows[124]
    one_kind = quality_trees.fit_quality_trees(docs, marked.where("quality = 1"))
    assert quality_trees.predict(one_kind, quality_trees.statistics("")[None])[0] > 0.9
    nothing = quality_trees.fit_quality_trees(docs.limit(0), marked.limit(0))
    assert quality_trees.score_quality(docs.limit(0), nothing).count() == 0


def test_toxicity_finds_unseen_inflections(spark):
    # "grobnik" is made up; its endings in the last documents occur nowhere before.
    insults = ["grobnika", "grobniks", "grobniken", "grobnikly"]
    texts = [prose(k) + (" " + insults[k % 3 if k < 200 else 3] if k % 4 == 0 else "") for k in range(240)]
    docs = documents(spark, texts + ODD)
    model = toxicity.fit_toxicity(docs, labels(spark, [(k, 1, int(k % 4 == 0)) for k in range(200)]))
    rows = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    toxic, plain = [rows[k] for k in range(200, 240, 4)], [rows[k] for k in range(200, 240) if k % 4]
    assert min(toxic) > max(plain)
    assert len(rows) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in rows.values())


def test_toxicity_counts_each_run_apart(spark, monkeypatch):
    rng = np.random.default_rng(6)
    texts = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 20_000)) for _ in range(8)]
    docs = documents(spark, texts).withColumn("label", (F.col("doc_id") % 2).cast("int"))
    want = [Counter(t[k:k + 5] for i in range(c, 8, 2) for t in [f" {texts[i]} "] for k in range(len(t) - 4)) for c in (0, 1)]
    got = {r["run"].to_bytes(5, "big").decode(): (r["plain"], r["toxic"]) for r in toxicity.count_runs(docs).collect()}
    assert got == {run: (want[0][run], want[1][run]) for run in want[0] | want[1]}

    # The same scores come out when most runs are joined instead of shipped.
    docs = documents(spark, [prose(k) + " grobnik" * (k % 4 == 0) for k in range(80)] + ODD)
    marked = labels(spark, [(k, 1, int(k % 4 == 0)) for k in range(60)])
    scores = []
    for most in (toxicity.SHIPPED_RUNS, 3):
        monkeypatch.setattr(toxicity, "SHIPPED_RUNS", most)
        model = toxicity.fit_toxicity(docs, marked)
        assert (model["ratios"].others is None) == (most > 3)
        scores.append([r["ratio"] for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()])
    assert len(scores[0]) == 80 + len(ODD) and any(scores[0]) and np.allclose(*scores)


# ---- licences and pages ---------------------------------------------------------------------

def test_licences_exact_and_misspelt(spark):
    texts = ["The MIT License, mit license.", "Licensd under the Apache Licence", "cc by cc by", "commit licenses", *ODD]
    rows = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in rows[:4]] == [
        (2, 1, 3, "mit"), (0, None, None, ""), (2, 0, 2, "cc-by"), (0, None, None, "")]
    assert rows[1]["labels"] == "apache" and 0.8 < rows[1]["score"] < 1 and rows[3]["labels"] == ""
    assert [s["errors"] for s in rows[1]["spans"]] == [2]
    assert all(r["score"] == 0 and r["n_base"] == 0 for r in rows[4:])


def test_other_licences_names_are_no_misspellings():
    for name in ("bsd", "gpl", "isc", "mitre", "limited"):
        for how in ("licensed", "released"):
            assert licenses.fuzzy_notices(f" it is {how} under the {name} license ") == []
    assert licenses.fuzzy_notices(" licensed under the apple license ") == []
    assert [f[0] for f in licenses.fuzzy_notices(" licensd undr the mit licence ")] == ["mit"]
    assert [f[0] for f in licenses.fuzzy_notices(" licensd under the apachee licence ")] == ["apache"]


def test_every_misspelling_within_the_bound_is_found():
    rng = np.random.default_rng(2)
    for notice, label in licenses.NOTICES.items():
        for _ in range(5):
            letters = list(notice)
            # Names have a stricter bound of their own.
            name = re.search(rf" ?\b({'|'.join(licenses.NAMES)})\b ?", notice)
            around = [k for k in range(len(letters)) if not name or not name.start() <= k < name.end()]
            for k in rng.choice(around, len(letters) // licenses.CHARS_PER_ERROR, replace=False):
                letters[k] = "z"
            assert label in {f[0] for f in licenses.fuzzy_notices(f" so {''.join(letters)} it is ")}


PAGE = ('<html><head><title>T</title><script>if (a<b) "</p>"</script></head><body><nav><a href="/">Home</a></nav>'
        '<div class="post n{n}"><h1>Title &amp; more</h1><p>First  part<br>goes <b>on</b>.<p>Second &lt;one&gt;.</div>'
        '<div class="comments"><p>{long}</p></div><footer>&copy; us</footer></body>')


def test_pages_give_the_article_alone(spark):
    want = "Title & more\nFirst part goes on.\nSecond <one>."
    html = [PAGE.format(n=k, long="Reader says hello. " * 30) for k in range(3)] + [None, "", "plain text", "<p>a<", "<script>x"]
    pages = spark.createDataFrame([(k, "http://a.example/x", h, "z") for k, h in enumerate(html)],
                                  "page_id long, url string, html string, path string")
    rows = html_text.extract_main_text(pages).orderBy("page_id").collect()
    assert [r["text"] for r in rows] == [want] * 3 + ["", "", "plain text", "a<", ""]
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


# ---- fingerprints and the mix ---------------------------------------------------------------

def test_articles_in_parts_stay_whole(spark):
    parts = [f"<h1>Title</h1><p>Lead.</p><{{0}} class=a>{prose(1)}</{{0}}><{{0}} class=b>{prose(2, 30)}</{{0}}>".format(t)
             for t in ("section", "div")]
    menu = '<nav><a href="/">Home</a></nav>'
    html = [f"<body>{menu}<article>{parts[0]}</article><div>Imprint</div></body>",
            f"<body>{menu}<div class=post>{parts[1]}</div></body>",
            *[f"<body>{menu}<div class=post><div class=a>{prose(k)}</div></div></body>" for k in (3, 4)],
            f"<body>{menu}<table><tr><td>{prose(5)}<td>{prose(6)}</table></body>"]
    hosts = ["a", "b", "b", "b", "c"]
    pages = spark.createDataFrame([(k, f"http://{h}.example/", t) for k, (h, t) in enumerate(zip(hosts, html))],
                                  "page_id long, url string, html string")
    rows = [r["text"] for r in html_text.extract_main_text(pages).orderBy("page_id").collect()]
    whole = f"Title\nLead.\n{prose(1)}\n{prose(2, 30)}"
    assert rows == [whole, whole, prose(3), prose(4), f"{prose(5)}\n{prose(6)}"]


def test_fingerprints_follow_the_next_document(spark):
    texts = ["The river is " + prose(k) for k in range(30)] + ODD
    docs = documents(spark, texts, [3 * k for k in range(len(texts))])
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(docs).collect()}
    order = list(range(len(texts) - 1, -1, -1))
    for k, following in zip(order, order[1:] + order[:1]):
        a, b, r = texts[k] or "", texts[following] or "", rows[3 * k]
        edited = a[:len(a) - len(a) // 2] + b[:len(a) // 2]
        assert r["n_chars"] == len(a) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r["near_edited"] <= 1 and (r["near_next"] == 1) == (r["fingerprint"] == rows[3 * following]["fingerprint"])
    assert rows[3 * 36]["fingerprint"] == rows[3 * 37]["fingerprint"] != ""


def test_mix_meets_its_targets(spark):
    sizes = {"a": 8000, "b": 2000, "c": 700, None: 300}
    docs = None
    for k, (source, n) in enumerate(sizes.items()):
        part = documents(spark, [prose(100 * k + j, n // 20) for j in range(20)] + [None, ""], range(100 * k, 100 * k + 22), source)
        docs = part if docs is None else docs.union(part)
    rows = mixing.mix_sources(docs).toPandas()
    assert len(rows) == 88 and (rows["taken"] <= 3 * rows["size"]).all()
    got = rows.groupby("source", dropna=False).agg(size=("size", "sum"), taken=("taken", "sum"), target=("target", "first"))
    # Weights 1, 2, 3, 1: "c" and null stop at three times their size, "a" and "b" share the rest.
    bounds = [3 * got["size"].iloc[2], 3 * got["size"].iloc[3]]
    left = got["size"].sum() - sum(bounds)
    assert np.allclose(got["target"], [left / 3, 2 * left / 3, *bounds])
    assert (abs(got["taken"] - got["target"]) <= 2 * mixing.BLOCK_WORDS + 0.02 * got["target"]).all()
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    assert again.groupby("doc_id")["taken"].sum().equals(rows.groupby("doc_id")["taken"].sum())
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


# ---- near copies and lines ------------------------------------------------------------------

def altered(words: str, seed: int) -> str:
    parts = words.split()
    parts[np.random.default_rng(seed).integers(len(parts))] = f"new{seed}"
    return " ".join(parts)


def test_near_copies_match_all_pairs(spark):
    texts = [altered(prose(k % 7, 80), k) for k in range(60)] + [prose(3, 80)] * 3 + [prose(k) for k in range(50, 70)] + ODD
    sets = [set(near_copies.shingles(t).tolist()) for t in texts]
    like = lambda a, b: len(a & b) >= 0.8 * len(a | b) - 1e-9
    distinct = {frozenset(s) for s in sets if s}
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and like(sets[a], sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_copies.near_copy_classes(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["class_id"] for r in rows] == group
    assert [r["n_links"] for r in rows] == [sum(like(s, d) for d in distinct if d != s) if s else 0 for s in sets]
    kept = near_copies.keep_one_of_each(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_different_texts_without_or_under_one_id_all_stay(spark):
    texts = [prose(1), prose(2), prose(2), prose(3), prose(4), prose(5), prose(5), None, "", ""]
    docs = documents(spark, texts, [None, None, None, 7, 7, None, 8, None, None, None])
    kept = near_copies.keep_one_of_each(docs).collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter(
        [(None, prose(1)), (None, prose(2)), (7, prose(3)), (7, prose(4)), (8, prose(5)), (None, None), (None, "")])


def test_blocks_of_a_large_bucket_find_the_same_links(spark, monkeypatch):
    docs = documents(spark, [altered(prose(5, 80), k) for k in range(40)])
    whole = near_copies.near_copy_classes(docs).orderBy("doc_id").collect()
    monkeypatch.setattr(near_copies, "BLOCK", 7)
    assert near_copies.near_copy_classes(docs).orderBy("doc_id").collect() == whole


def test_lines_that_came_before_are_removed(spark):
    shared = prose(9, 80)
    texts = [f"{shared}\nshort line\n\n{prose(1)}", f"short line\n{prose(2)}\n{altered(shared, 3)}", f"{prose(4)}\n{prose(4)}",
             shared, *ODD]
    docs = documents(spark, texts)
    gone = {r["doc_id"]: r["removed"] for r in line_dedup.repeated_lines(docs).collect()}
    first = {k: v for k, v in gone.items() if k < 4}
    assert first == {1: [0, 2], 2: [1], 3: [0]}
    kept = {r["doc_id"]: r for r in line_dedup.remove_lines(docs).collect()}
    assert 3 not in kept and kept[1]["text"] == prose(2) and kept[0]["text"] == texts[0]
    assert kept[4]["text"] is None and kept[5]["text"] == "" and 8 not in kept
    assert line_dedup.remove_lines(docs.limit(0)).count() == 0


def test_removed_lines_match_a_plain_search(spark, monkeypatch):
    def tokens(line):
        words = re.findall("[a-z0-9]+", line.lower())
        return frozenset(tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))) if words else None

    rng = np.random.default_rng(12)
    base = [prose(100 + k, int(rng.integers(3, 150))) for k in range(12)]
    texts = []
    for _ in range(60):
        lines = []
        for _ in range(rng.integers(1, 5)):
            words = base[rng.integers(12)].split()
            for _ in range(rng.integers(0, 4)):
                words[rng.integers(len(words))] = "changed"
            lines.append(" ".join(words))
        texts.append("\n--\n".join(lines))
    seen, want = [], {}
    for k, t in enumerate(texts):
        for number, line in enumerate(t.split("\n")):
            mine = tokens(line)
            if mine:
                if any(len(mine & other) >= 0.8 * len(mine | other) for other in seen):
                    want.setdefault(k, []).append(number)
                seen.append(mine)
    docs = documents(spark, texts)
    for block in (line_dedup.BLOCK, 5):  # lines of a frequent token are split into blocks
        monkeypatch.setattr(line_dedup, "BLOCK", block)
        monkeypatch.setattr(line_dedup, "AT_ONCE", 10 * block)
        assert {r["doc_id"]: r["removed"] for r in line_dedup.repeated_lines(docs).collect()} == want


def test_class_names_that_only_mention_furniture_keep_their_text(spark):
    words = "The tide came in before noon and the harbour filled with boats. " * 4
    kept = ["content with-sidebar", "page no-header", "share-price", "headline", "navy", "comment-free"]
    gone = ["sidebar", "site-footer", "comments-list", "ad-slot", "main_nav", "social-share", "related-posts"]
    html = [f"<body><div class='{name}'>{words}</div><div>short end</div></body>" for name in kept + gone]
    rows = spark.createDataFrame([(k, f"http://h{k}.example/", h, "x", "y") for k, h in enumerate(html)],
                                 "page_id long, url string, html string, host string, path string")
    found = html_text.extract_main_text(rows).orderBy("page_id").collect()
    assert [r["page_id"] for r in found if words.strip() in r["text"]] == list(range(len(kept)))
    assert {(r["host"], r["path"]) for r in found} == {("x", "y")}


# ---- tokens ---------------------------------------------------------------------------------

def test_pieces_equal_the_library_and_come_back(spark):
    from sentencepiece import SentencePieceProcessor

    model = pieces.default_model()
    vocabulary, library = pieces.read_vocabulary(model), SentencePieceProcessor(model_file=model)
    rng = np.random.default_rng(6)
    signs = list("  \t\nabcdeinorstThé日本😀ﬁ0019.,-_(){}")
    texts = ODD + ["".join(rng.choice(signs, rng.integers(30))) for _ in range(400)]
    docs = documents(spark, texts).withColumn("ids", pieces.piece_ids(spark, "text", vocabulary))
    rows = docs.withColumn("back", pieces.piece_text(spark, "ids", vocabulary)).orderBy("doc_id").collect()
    assert [r["ids"] for r in rows] == [None if t is None else library.encode(t) for t in texts]
    assert [r["back"] for r in rows] == texts


def test_only_lengths_of_pieces_are_tried():
    machine, tried = pieces.Transducer(pieces.read_vocabulary(pieces.default_model())), []

    class Arcs(dict):
        def get(self, piece):
            tried.append(piece)
            return super().get(piece)

    machine.after.default_factory = Arcs
    word = "▁toontionearenationcountering"  # made up for the test
    machine.shortest_path(word)
    known = {(piece[:4], len(piece)) for piece in machine.ids}
    assert all((s[:4], len(s)) in known for s in tried if len(s) > 3 and not word.endswith(s))


def test_ids_of_only_empty_and_missing_texts_come_back(spark):
    vocabulary = pieces.read_vocabulary(pieces.default_model())
    rows = spark.createDataFrame([([],), (None,)], "ids array<int>").coalesce(1)
    assert [r[0] for r in rows.select(pieces.piece_text(spark, "ids", vocabulary)).collect()] == ["", None]


def test_fixed_folds_follow_the_key(spark):
    from zlib import crc32

    from auditlake.llm.labels import fold
    rows = spark.range(50).select("id", fold(F.col("id"), 5).alias("f")).collect()
    assert all(r["f"] == crc32(str(r["id"]).encode()) % 5 for r in rows)
