"""Personal data in texts: patterns propose spans, checksums confirm them, context rates them.

A proposed span counts only if its validator agrees: the Luhn sum of card numbers, the
remainder of 97 of bank account numbers, the range of address parts, the number of digits.
Its score starts at what the pattern alone is worth and rises with a fitting word nearby.
E-mail and IP addresses, long card numbers and international phone numbers always stay.
The other kinds stay if their score reaches :data:`KEEP_FROM`, unless they overlap a span
that is kept already.

Null and empty texts have no spans.  Every other column of the table stays as it is, but for
one named like the output.
"""

from __future__ import annotations

import re
from typing import Callable, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
#: Least score of the kinds that need context, what a fitting word adds, and how far it may be.
KEEP_FROM, CONTEXT_BONUS, CONTEXT_LETTERS = 0.5, 0.3, 40

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def luhn(number: str) -> bool:
    """Whether the digits' Luhn sum is a multiple of ten."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in number[-2::-2]]
    return (sum(map(int, number[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(found: str) -> bool:
    """Whether a bank account number leaves the remainder 1, its letters read as 10 to 35."""
    code = found.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _address_parts(found: str) -> bool:
    parts = [p.lstrip("0") for p in found.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _card(least: int, most: int) -> Callable[[str], bool]:
    return lambda found: least <= len(digits(found)) <= most and luhn(digits(found))


def _security_number(found: str) -> bool:
    area, group, serial = found.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


class Kind(NamedTuple):
    """One kind of personal data; ``always`` keeps its spans whatever their score."""

    pattern: re.Pattern
    valid: Callable[[str], bool]
    score: float
    context: re.Pattern
    always: bool = False


def _near(words: str) -> re.Pattern:
    return re.compile(rf"\b(?:{words})\b", re.IGNORECASE)


_CARD_WORDS = _near("card|credit|debit|visa|mastercard|amex|payment|cvv|expires?")
_PHONE_WORDS = _near("phone|tel|telephone|mobile|cell|fax|call|whatsapp")

#: In the order in which spans are listed.  A run of digits is tried from its first digit only:
#: the address pattern fails at the others as well.
KINDS = {
    "email": Kind(re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), bool, 0.7,
                  _near("e-?mail|mail|contact|write"), True),
    "ip": Kind(re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _address_parts, 0.6,
               _near("ip|address|host|server|login"), True),
    "card": Kind(re.compile(r"[0-9](?:[ -]?[0-9])+"), _card(16, 19), 0.6, _CARD_WORDS, True),
    "phone": Kind(re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda found: 8 <= len(digits(found)) <= 15, 0.7,
                  _PHONE_WORDS, True),
    "iban": Kind(re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
                            r"(?![A-Za-z0-9])"), mod_97, 0.7, _near("iban|account|bank|transfer")),
    "short_card": Kind(re.compile(r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,14}(?![ -]?[0-9])"), _card(13, 15), 0.3,
                       _CARD_WORDS),
    "security_number": Kind(re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), _security_number, 0.3,
                            _near("ssn|social security|tax ?id")),
    "local_phone": Kind(re.compile(r"(?<![0-9+.-])\(?[0-9]{2,5}\)?[ ./-]?[0-9]{3,4}[ .-][0-9]{3,5}(?![0-9.-])"),
                        lambda found: 8 <= len(digits(found)) <= 12, 0.25, _PHONE_WORDS),
}
#: The kinds kept whatever their score.
ALWAYS = [name for name, kind in KINDS.items() if kind.always]


def _proposals(name: str, pattern: re.Pattern, text: str):
    """Places where a pattern matches, from left to right without overlaps.

    An e-mail address is found by its ``@`` and then followed to the left, so that a long
    run of letters is read once and not from each of its letters.
    """
    last = 0
    for m in pattern.finditer(text):
        start, end = m.span()
        if name == "email":
            while start > last and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start == m.start():
                continue
        last = end
        yield start, end


def find_personal_data(text: str | None) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (exclusive) and score of each span, by kind, then start."""
    found, taken = [], []
    for name, kind in KINDS.items() if text else ():
        mine = []
        for start, end in _proposals(name, kind.pattern, text):
            if not kind.valid(text[start:end]):
                continue
            around = text[max(0, start - CONTEXT_LETTERS):start] + "\n" + text[end:end + CONTEXT_LETTERS]
            score = kind.score + (CONTEXT_BONUS if kind.context.search(around) else 0.0)
            if kind.always or score >= KEEP_FROM and not any(start < b and a < end for a, b in taken):
                mine.append((name, start, end, round(score, 2)))
        found += mine
        taken += [span[1:3] for span in mine]
    return found


def personal_spans(text: str | Column) -> Column:
    """The spans of a text column, as :data:`SPANS`; places count code points."""
    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        rows = [find_personal_data(t.as_py()) for t in texts]
        flat = list(zip(*(span for row in rows for span in row))) or [[]] * 4
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.float64()]
        spans = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(flat, kinds)], ["kind", "start", "end", "score"])
        ends = [0]
        for row in rows:
            ends.append(ends[-1] + len(row))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)

    return find(text)


def mark_personal_data(docs: DataFrame, text: str = "text", output: str = "spans") -> DataFrame:
    """``docs`` with the spans of each text in the column ``output``."""
    return docs.withColumn(output, personal_spans(F.col(text)))


def mask_personal_data(text: str | Column, spans: str | Column) -> Column:
    """The text with each span replaced by its kind, as ``<email>``; of overlapping spans the first one counts."""
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (text, spans))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                 s["kind"].alias("kind"))))
    step = lambda done, s: F.when(s["start"] < done["at"], done).otherwise(F.struct(
        F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("<"), s["kind"], F.lit(">"))
        .alias("out"), s["end"].alias("at")))
    return F.aggregate(ordered, start, step, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))


ship_by_value(__name__)
