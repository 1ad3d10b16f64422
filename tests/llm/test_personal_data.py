"""Personal data against the patterns alone.  All addresses and numbers are made up for the test."""

import random
import re


from auditlake.llm import personal_data as pii

LETTERS = "[A-Za-z0-9._%+-]+"


def plain_luhn(number):
    total = 0
    for k, d in enumerate(reversed(number)):
        d = int(d) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(text):
    """The four kinds that always count, each by its pattern as it is written."""
    only = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (LETTERS + r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(only(s)) <= 19 and plain_luhn(only(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(only(s)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in rules.items()
            for m in re.finditer(pattern, text or "") if valid(m[0])]


def always(text):
    return [s[:3] for s in pii.find_personal_data(text) if s[0] in pii.ALWAYS]


def test_spans_match_the_plain_patterns():
    rng = random.Random(5)
    parts = ["ann.b@mail.example.com", "x@y", "@", "_", "a@b.c_d@e.f", "10.0.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "007.1.1.1",
             "4539578763621486", "4539 5787 6362 1486", "4539-5787-6362-1487", "+1 (212) 555-0147", "+49", "+(", ".", "-", " ",
             "é", "😀", "12", "0", "9" * 25, "word"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) + rng.choice(["", " ", ""]) for _ in range(rng.randint(1, 9)))
        assert always(text) == plain_spans(text), text


def test_long_runs_are_read_in_one_pass():
    for text in ("a" * 300_000, "1" * 300_000, "999." * 80_000, "+1((" * 80_000, "a@" * 150_000, "1 " * 150_000):
        assert always(text) == []


def test_context_and_checksums_decide_the_other_kinds():
    kinds = lambda text: [(s[0], text[s[1]:s[2]]) for s in pii.find_personal_data(text)]
    assert kinds("to GB82 WEST 1234 5698 7654 32 today") == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert kinds("to GB83 WEST 1234 5698 7654 32 today") == []
    assert kinds("SSN 219-09-9999") == [("security_number", "219-09-9999")]
    assert kinds("part 219-09-9999") == kinds("SSN 000-09-9999") == []
    assert kinds("Amex 3782 822463 10005") == [("short_card", "3782 822463 10005")]
    assert kinds("call 0171 555 0147 now") == [("local_phone", "0171 555 0147")]
    assert kinds("lot 0171 555 0147 now") == []
    near, far = (pii.find_personal_data(t)[0][3] for t in ("mail a@b.example", "seen: a@b.example"))
    assert near > far


def test_every_row_keeps_its_columns_and_is_masked(spark):
    texts = [None, "", "a@b.example", "a@b.example", "😀 +1 (212) 555-0147, 10.0.0.1.", "x" * 100_000]
    docs = spark.createDataFrame([(k, t, "old", "kind") for k, t in enumerate(texts)], "doc_id long, text string, spans string, kind string")
    rows = pii.mark_personal_data(docs).withColumn("masked", pii.mask_personal_data("text", "spans")).orderBy("doc_id").collect()
    assert [[(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in rows] == [plain_spans(t) for t in texts]
    assert [r["masked"] for r in rows] == [None, "", "<email>", "<email>", "😀 <phone>, <ip>.", "x" * 100_000]
    assert all(r["kind"] == "kind" for r in rows)
    assert pii.mark_personal_data(docs.limit(0)).count() == 0
