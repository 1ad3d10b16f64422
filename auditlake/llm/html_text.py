"""Main text of web pages by a vote of each host's pages.

Pages of one host share a template, so the element that holds the article has the
same path on all of them.  Each page scores its containers by all text below them: link
text counts against, and menus, notices and comments don't count.  The path of the
container that holds the whole article, written as tags with their classes (digits
dropped), is the page's vote.  Spark sums the votes per host, and each page's text is
then taken from its host's winning path.  A page that lacks that path falls back to its
own container, and so does one whose article has further parts around that path.

Null and empty pages, and pages without any container text, give an empty text.
Repeated rows count as votes and get equal texts.  Pages without a host vote together.
Ties between paths go to the first in text order.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.shipping import ship_by_value
from ..session import materialize
from .labels import BROADCAST_ROWS

#: Elements whose whole content is never article text.
SKIPPED = frozenset("script style noscript template nav header footer aside form button select "
                    "textarea iframe svg head title menu dialog".split())
#: Words of class names and ids that mark an element as page furniture, and words that may stand beside them.
#: Any other word beside them speaks of something else, as in ``with-sidebar`` or ``share-price``.
FURNITURE = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|"
    r"login|menu|modal|nav(?:bar|igation)?|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|"
    r"share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget", re.I)
BESIDE = frozenset("site page main top bottom left right global primary secondary list box bar wrapper wrap container "
                   "section area block button buttons link links form inner slot item items group row panel icons posts".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr br".split())
#: Elements within which a left-out end tag is looked for.
HOLDERS = frozenset("ul ol dl table select".split())
CONTAINERS = frozenset("article main section div td body".split())
#: Share of a page's text that its article's container holds at least.
NEARLY_ALL = 0.95
ROLES = frozenset("banner navigation complementary contentinfo search form dialog".split())


#: Elements whose content is plain characters up to their end tag.
RAW = frozenset("script style textarea title iframe noscript xmp".split())
#: Elements that end an open element of the same kind when their own start comes.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
                  r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
_MARK = re.compile(r"""(?<![^\s"'/])(class|id|role|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)


def is_furniture(names: str) -> bool:
    """Whether one of an element's class names or ids marks it as page furniture."""
    for name in names.split():
        words = [w for w in re.split(r"[-_\d]+", name.lower()) if w and w not in BESIDE]
        if words and all(map(FURNITURE.fullmatch, words)):
            return True
    return False


class Page(NamedTuple):
    """Text blocks of a page and the containers they lie in; container 0 is the page."""

    paths: list[str]
    above: list[int]
    scores: list[float]
    blocks: list[tuple[int, str]]


def parse_page(html: str | None) -> Page:
    """Blocks and containers of a page.  Broken markup is read as far as it goes."""
    html = html or ""
    page = Page([""], [-1], [0.0], [])
    stack = [("", 0, False)]  # tag, its container, whether its content is skipped
    text: list[str] = []
    links = at = 0

    def end_block() -> None:
        block = " ".join("".join(text).split())
        text.clear()
        if block:
            page.blocks.append((stack[-1][1], block))
            page.scores[stack[-1][1]] += len(block)

    while at < len(html):
        m = _TAG.search(html, at)
        data = html[at:m.start() if m else len(html)]
        if data and not stack[-1][2]:
            text.append(unescape(data) if "&" in data else data)
            if links:
                page.scores[stack[-1][1]] -= 2 * len(data)
        if not m:
            break
        at = m.end()
        ends, tag, attrs = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if not tag:
            continue
        tag = tag.lower()
        links = tag == "a" and not ends or links and not (tag == "a" or tag not in INLINE)
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        if text:
            end_block()
        if ends or tag in SIBLINGS:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
                if not ends and (stack[k][0] in CONTAINERS or stack[k][0] in HOLDERS):
                    break
        if ends or tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        above, skipped = stack[-1][1:]
        marks = {k.lower(): a or b or c for k, a, b, c in _MARK.findall(attrs)} if attrs else {}
        skipped = (skipped or tag in SKIPPED or "hidden" in marks or marks.get("role", "").lower() in ROLES
                   or tag not in ("body", "html") and any(is_furniture(marks.get(k, "")) for k in ("class", "id")))
        if tag in CONTAINERS and not skipped:
            classes = "".join(f".{c}" for c in sorted(re.sub(r"\d+", "", marks.get("class", "")).split()))
            page.paths.append(f"{page.paths[above]}/{tag}{classes}")
            page.above.append(above)
            page.scores.append(0.0)
            above = len(page.paths) - 1
        stack.append((tag, above, skipped))
    end_block()
    return page


def best_path(page: Page) -> str:
    """Path of the container that holds the page's article as a whole.

    That is the outermost ``article``, or else ``main``, with more than half of the page's
    text, or else the deepest container with nearly all of it.
    """
    below = list(page.scores)
    for c in range(len(below) - 1, 0, -1):
        below[page.above[c]] += max(below[c], 0)
    if below[0] <= 0:
        return ""
    for tag in ("article", "main"):
        for c, path in enumerate(page.paths):
            if path.rpartition("/")[2].partition(".")[0] == tag and below[c] > below[0] / 2:
                return path
    return page.paths[max(c for c, n in enumerate(below) if n >= NEARLY_ALL * below[0])]


def text_below(page: Page, path: str) -> str:
    """Blocks in containers at or below ``path``, one per line, in page order."""
    inside = [False] * len(page.paths)
    for c, p in enumerate(page.paths):
        inside[c] = p == path or c > 0 and inside[page.above[c]]
    return "\n".join(text for c, text in page.blocks if inside[c])


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning container path of each ``__host``, in ``__path``."""
    @F.pandas_udf("string")
    def vote(html: pd.Series) -> pd.Series:
        return html.map(lambda h: best_path(parse_page(h)), na_action=None)

    votes = (pages.select("__host", vote("html").alias("__path")).where("__path != ''")
             .groupBy("__host", "__path").count())
    order = Window.partitionBy("__host").orderBy(F.desc("count"), "__path")
    return votes.withColumn("__n", F.row_number().over(order)).where("__n = 1").select("__host", "__path")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (``url``, ``html``) with their main text in ``text`` (replaced if there).

    An article's own ``header`` is left out like any other.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\s*[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    pages = pages.withColumn("__host", host)

    @F.pandas_udf(T.StringType())
    def take(html: pd.Series, path: pd.Series) -> pd.Series:
        out = []
        for h, p in zip(html, path):
            page = parse_page(h)
            own = best_path(page)
            # The body alone says nothing about where the article lies.
            wider = p and own.count("/") > 1 and p.startswith(f"{own}/")
            out.append((text_below(page, p) if p and not wider else "") or text_below(page, own))
        return pd.Series(out, dtype=object)

    paths = materialize(host_paths(pages), "host-paths")
    paths = F.broadcast(paths) if paths.count() <= BROADCAST_ROWS else paths
    return pages.join(paths, "__host", "left").withColumn("text", take("html", "__path")).drop("__host", "__path")


ship_by_value(__name__)
