"""Main text of web pages: the contiguous stretch of a page that scores highest.

A page is read as a row of tags and words. Words in places that usually hold content score
positive, words in menus, footers or adverts and most tags negative. The weights are log odds
counted on pages that mark their own content (``<article>`` or ``<main>``). One linear scan
finds the stretch with the largest sum; unwanted parts inside it are left out.

Names such as "sidebar" mark a part as unwanted, but they also stand on wrappers of whole
pages ("with-sidebar") and on sections of an article ("related-work"). So a part that holds
the page's content is never unwanted, nor is a section of an article that holds running text,
nor, on pages without marked content, one that mostly holds content on other pages.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, elements whose content is no text, and tags. An unclosed one runs to the end of the page.
#: In a tag, a quote opens a value only right after an equals sign; elsewhere it is a character like others.
MARKUP = re.compile(r"<!--(?:.*?-->|.*)|<(script|style|template|noscript|textarea|svg|iframe|select)\b(?:.*?</\1\s*>|.*)"
                    r"|<[!?][^>]*>?|<(/?)([a-zA-Z][\w:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^<>=]+|=)*)>?", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
CONTENT = {"article", "main"}
#: Elements valid without an end tag: what a start tag closes, unless one of the second list was opened since.
CELLS, ROW_GROUPS = ("td", "th"), ("tbody", "thead", "tfoot")
CLOSES = {"li": (("li",), ("ul", "ol", "menu")), "body": (("head",), ()),
          **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))), **dict.fromkeys(CELLS, (CELLS, ("table", "tr"))),
          "tr": (("tr", *CELLS), ("table", *ROW_GROUPS)), **dict.fromkeys(ROW_GROUPS, ((*ROW_GROUPS, "tr", *CELLS), ("table",)))}
#: Elements, and words in class or id names, that stand for something other than the page's own text.
UNWANTED_TAGS = set("aside button dialog fieldset footer form head header menu nav title".split())
UNWANTED_NAME = re.compile(r"(?:^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav\w*|"
                           r"newsletter|notice|pager|pagination|popup|promo\w*|related|respond|share|sharing|sidebar|social|sponsor\w*|"
                           r"subscribe|toolbar|widget)(?=$|[\s_-])", re.I)
#: Names of parts that may hold whole paragraphs and still aren't the page's own text.
OTHER_PROSE = re.compile(r"(?:^|[\s._-])(ads?|advert\w*|comments?|consent|cookies?|disqus|newsletter|promo\w*|respond|sponsor\w*|subscribe)(?=$|[\s_-])", re.I)
#: Names of parts of an article that are set beside its text.
SET_ASIDE = re.compile(r"(?:^|[\s_-])(notice|sidebar)(?=$|[\s_-])", re.I)
#: Names of articles that are comments or teasers; "has-comments" is none.
OTHER_ARTICLE = re.compile(r"(?:^|\s)(comments?|related|promo\w*|sponsor\w*)(?=$|[\s_-])", re.I)
#: Elements that hold no main text, however much of the page they take.
NEVER_WRAPPERS = set("aside button dialog footer head menu nav title".split())
#: Words without a tag in between that make running text.
RUNNING = 20


@dataclass(slots=True)
class Element:
    """An element of a page, with the place of the one around it and its words outside links."""

    tag: str
    names: str
    parent: int
    words: int = 0
    running: bool = False  # holds running text outside links
    flagged: int = 0  # how many elements from here up have an unwanted tag or name
    holds_content: bool = False
    key: str = "page"
    unwanted: bool = False
    inside: bool = False  # within marked content


def read_page(html: str) -> tuple[list[Element], list[tuple[int, str, str, int]]]:
    """The elements, parents first, and the tags and texts in order, as (element, tag, text, words)."""
    elements, pieces, stack = [Element("", "", 0)], [], [0]
    opened = defaultdict(list)  # for each tag, where its open elements stand in the stack
    at, linked = 0, False

    def close(depth):
        while len(stack) > depth:
            opened[elements[stack.pop()].tag].pop()

    def add_text(text):
        pieces.append((stack[-1], "", text, words := len(text.split())))
        if not linked:
            elements[stack[-1]].words += words
            elements[stack[-1]].running |= words >= RUNNING

    for m in MARKUP.finditer(html):
        if m.start() > at:
            add_text(html[at:m.start()])
        at = m.end()
        if not (tag := (m[3] or "").lower()):
            continue
        pieces.append((stack[-1], tag, "", 0))
        if tag == "a":
            linked = not m[2]
        if m[2]:
            if opened[tag]:
                close(opened[tag][-1])
        elif tag not in VOID and tag not in INLINE:
            if tag == "p" and elements[stack[-1]].tag == tag:
                close(len(stack) - 1)
            ends, limits = CLOSES.get(tag, ((), ()))
            limit = max((opened[t][-1] for t in limits if opened[t]), default=0)
            close(min((opened[t][bisect_right(opened[t], limit)] for t in ends if opened[t] and opened[t][-1] > limit), default=len(stack)))
            names = " ".join(filter(None, (x for found in NAMES.findall(m[4]) for x in found)))
            elements.append(Element(tag, names.lower(), stack[-1]))
            opened[tag].append(len(stack))
            stack.append(len(elements) - 1)
    if at < len(html):
        add_text(html[at:])
    return elements, pieces


def judge(elements: list[Element], weights: dict[str, float]) -> None:
    """Set the key of each element, whether it is unwanted and whether it lies within marked content."""
    for e in reversed(elements[1:]):
        elements[e.parent].words += e.words
        elements[e.parent].running |= e.running
    content = []
    for e in elements[1:]:
        # A class on the content element itself ("article has-comments") doesn't disqualify it.
        own = OTHER_ARTICLE.search(e.names) if e.tag in CONTENT else e.tag in UNWANTED_TAGS or e.tag not in ("body", "html") and UNWANTED_NAME.search(e.names)
        e.flagged = elements[e.parent].flagged + bool(own)
        if e.tag in CONTENT and not own:
            content.append(e)
    # Comments and teasers are often articles too, so the content is what the fewest unwanted parts surround.
    fewest = min((e.flagged for e in content), default=0)
    for e in (c for c in content if c.flagged == fewest):
        while e is not elements[0] and not e.holds_content:
            e.holds_content, e = True, elements[e.parent]
    for e in elements[1:]:
        up = elements[e.parent]
        own = f"{e.tag}.{e.names}" if e.names and e.tag not in CONTENT else e.tag
        bad = e.flagged > up.flagged and not e.holds_content
        if bad and e.tag not in CONTENT:
            if up.inside and e.tag in ("header", "div") and {m[1] for m in UNWANTED_NAME.finditer(e.names)} <= {"header"}:
                bad = False  # an article's own header holds its title
            elif up.inside and e.tag not in UNWANTED_TAGS:  # the page itself decides, whatever other pages call such a part
                bad = not e.running or bool(OTHER_PROSE.search(e.names) or SET_ASIDE.search(e.names))
            elif e.tag not in UNWANTED_TAGS and weights.get(own, 0.0) > 0:
                bad = False
            elif not content and e.tag not in NEVER_WRAPPERS:
                bad = e.words <= elements[0].words * (0.9 if OTHER_PROSE.search(e.names) else 0.5)
        e.key, e.unwanted = up.key if up.unwanted else own, up.unwanted or bad
        e.inside = up.inside or e.tag in CONTENT and not e.unwanted


def runs(html: str, weights: dict[str, float]) -> Iterator[tuple[str, str, int, Element]]:
    """The page in order, as (key, text, words, element around it).

    Tags come as ("<name>", "", 0, ...), text with the key of its place: the nearest named or
    unwanted element around it, or its block.
    """
    elements, pieces = read_page(html)
    judge(elements, weights)
    for place, tag, text, words in pieces:
        yield f"<{tag}>" if tag else elements[place].key, text, words, elements[place]


def count_places(pages: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many words or tags of each key lie inside and outside the marked content.

    Under an unwanted name only running text counts as inside: a section of an article has
    some, a share bar has not. Adverts and comments have it too, so they never count.
    """
    inside, outside = Counter(), Counter()
    for batch in pages:
        for html in batch["html"]:
            for key, text, words, place in runs(html, {}):
                content = place.inside and (not place.unwanted or words >= RUNNING and not OTHER_PROSE.search(key) and key.split(".")[0] not in UNWANTED_TAGS)
                (inside if content else outside)[key] += words if text else 1
    keys = [*{*inside, *outside}]
    yield pd.DataFrame({"key": pd.Series(keys, dtype=str), "inside": [float(inside[k]) for k in keys], "outside": [float(outside[k]) for k in keys]})


def learn_weights(pages: DataFrame, html_col: str = "html", sample: int = 2000) -> dict[str, float]:
    """Log odds of content for each key, counted on about ``sample`` pages that mark their content."""
    labelled = pages.select(F.col(html_col).alias("html")).where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    share = max(1, labelled.count() // sample)
    drawn = labelled.where(F.pmod(F.xxhash64("html"), F.lit(share)) == 0)
    counts = (drawn.mapInPandas(count_places, "key string, inside double, outside double").groupBy("key")
              .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).where("inside + outside >= 5"))
    return {r.key: math.log((r.inside + 1) / (r.outside + 1)) for r in counts.collect()}


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the stretch with the largest sum, the longest of equals; (0, 0) if none is positive."""
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > best or total == best and span != (0, 0) and start == span[0]:
            best, span = total, (start, i + 1)
    return span


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best stretch, one per line, white space inside a block evened out."""
    page = [*runs(html or "", weights)]
    scores = []
    for key, text, words, place in page:
        if place.inside and (place.unwanted or not text):
            scores.append(0.0)  # left out below anyway, so it must not part a title from its article
        elif not text:
            scores.append(max(-2.0, min(0.0, weights.get(key, 0.0))) if key[1:-1] not in INLINE else 0.0)
        else:  # places never seen count as content, unless their element or name speaks against it
            word = -2.0 if place.unwanted else max(0.5, min(4.0, weights.get(key, 1.0)))
            scores.append(word * words)
    start, end = best_stretch(scores)
    blocks = [[]]
    for key, text, _, place in page[start:end]:
        if text and not place.unwanted:
            blocks[-1].append(text)
        elif key == "<br>":
            blocks[-1].append(" ")
        elif not text and key[1:-1] not in INLINE:
            blocks.append([])
    lines = (" ".join(unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, html_col: str = "html", weights: dict[str, float] | None = None, to: str = "text") -> DataFrame:
    """The pages with a column ``to`` that holds their main text, from the whole page.

    Null and empty pages, and pages without content, get an empty text. Weights are learned
    from the pages themselves unless given. Broken markup is read as far as it goes; repeated
    rows are each extracted. A column that is already called ``to`` is replaced.
    """
    weights = learn_weights(pages, html_col) if weights is None else weights

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page, weights) for page in html.to_pylist()], pa.string())

    return pages.withColumn(to, extract(F.col(html_col)))
