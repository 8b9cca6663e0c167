"""Main text of web pages by maximum-scoring subsequence.

A page is a row of words and tags.  Each word scores by the element it stands
in, each tag costs something, and one linear scan finds the stretch with the
highest sum: the article.  What the scores are is learned from pages that mark
their article themselves.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
ROLE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
INLINE = set("a abbr acronym b bdi bdo big cite code data dfn em font i ins del kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
NO_END = set("area base br col embed hr img input link meta source track wbr".split())
# Elements that an article's text never stands in, and the names that sites give to such boxes.
# The page and the article are no such boxes, whatever their names say.
PAGE_TAGS = set("html body main article".split())
ARTICLE_TAGS = set("article main".split())
ASIDE_TAGS = set("nav footer aside form button select head title menu dialog".split())
ASIDE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer menu modal nav navbar "
    "navigation newsletter notice popup promo related respond share sharing sidebar social sponsor sponsored subscribe widget".split()
)
HEADER_NAMES = set("header masthead".split())  # those of the site; an article's own header has its title
OWN_NAMES = set("article content entry post story".split())
NAME_PARTS = re.compile(r"[^a-z0-9]+")


@dataclass
class Piece:
    """A tag or a run of text, with the element it stands in."""

    place: str
    words: int = 0
    text: str = ""
    breaks: bool = False
    aside: bool = False
    article: bool = False
    boxes: tuple[Box, ...] = ()


@dataclass(eq=False)
class Box:
    """An element whose name hints that it stands beside the text."""

    words: int = 0
    article: bool = False


@dataclass(frozen=True)
class Element:
    """An open element and what holds for all inside it."""

    tag: str = ""
    name: str = ""  # of the nearest block, with " link" inside links
    aside: bool = False
    article: bool = False
    boxes: tuple[Box, ...] = ()


@dataclass(frozen=True)
class PageModel:
    """What a word is worth in each kind of element, and what each tag costs."""

    words: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)


def _beside(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element surely stands beside the text, and whether parts of its names hint at it."""
    if tag in PAGE_TAGS:
        return False, False
    names = " ".join("".join(m) for m in ROLE.findall(attributes)).lower().split() if attributes else ()
    if tag in ASIDE_TAGS or not ASIDE_NAMES.isdisjoint(names):
        return True, False
    parts = {part for name in names for part in NAME_PARTS.split(name)}
    header = not in_article and (tag == "header" or not HEADER_NAMES.isdisjoint(parts)) and OWN_NAMES.isdisjoint(parts)
    return False, header or not ASIDE_NAMES.isdisjoint(parts)


def pieces_of(page: str) -> list[Piece]:
    """The tags and texts of ``page`` in order; scripts, styles and comments are left out.

    Tags that are never closed end with the element around them.  An element with
    a name such as ``ad-slot`` or ``has-sidebar`` counts as a box beside the text if it
    holds no article and less than half of the page's other words.
    """
    open_tags: list[Element] = []
    pieces: list[Piece] = []
    around = Element()
    for m in TOKEN.finditer(page):
        tag, text = (m[3] or "").lower(), m[5]
        if text is not None:
            text = html.unescape(text)
            pieces.append(Piece(around.name, len(text.split()), text, False, around.aside, around.article, around.boxes))
        elif tag:
            breaks, before = tag not in INLINE, around
            if m[2]:
                if any(t.tag == tag for t in open_tags):
                    while open_tags.pop().tag != tag:
                        pass
            elif tag not in NO_END and not m[4].endswith("/"):
                if breaks and open_tags and open_tags[-1].tag == tag == "p":
                    open_tags.pop()
                inside = open_tags[-1] if open_tags else Element()
                name = tag if breaks else inside.name
                if (tag == "a" or inside.name.endswith(" link")) and not name.endswith(" link"):
                    name += " link"
                sure, hinted = _beside(tag, m[4], inside.article)
                if tag in ARTICLE_TAGS:
                    for box in inside.boxes:
                        box.article = True
                boxes = (*inside.boxes, Box()) if hinted else inside.boxes
                open_tags.append(Element(tag, name, inside.aside or sure, inside.article or tag in ARTICLE_TAGS, boxes))
            around = open_tags[-1] if open_tags else Element()
            boxes = max(before.boxes, around.boxes, key=len)
            pieces.append(Piece(("/" if m[2] else "") + tag, breaks=breaks, aside=before.aside or around.aside, boxes=boxes))
    _settle(pieces)
    return pieces


def _settle(pieces: list[Piece]) -> None:
    """Mark the pieces in boxes that turned out to stand beside the text."""
    total = 0
    for p in pieces:
        if not p.aside:
            total += p.words
            for box in p.boxes:
                box.words += p.words
    for p in pieces:
        p.aside = p.aside or any(not box.article and 2 * box.words < total for box in p.boxes)


def main_text(page: str | None, model: PageModel) -> str:
    """The text of the best stretch of ``page``, blocks joined by one space; empty for NULL and for pages without text.

    Boxes beside the text are left out, so they neither add to a stretch nor cut it.
    """
    pieces = pieces_of(page or "")
    best = total = 0.0
    start, found = 0, (0, 0)
    for i, p in enumerate(pieces):
        if p.aside:
            continue
        if p.words:
            total += p.words * model.words.get(p.place, -0.5 if p.place.endswith(" link") else 0.5)
        elif not p.text:
            total -= model.tags.get(p.place, 0.05)
        if total > best:
            best, found = total, (start, i + 1)
        if total <= 0:
            total, start = 0.0, i + 1
    parts = [" " if p.breaks else p.text for p in pieces[found[0] : found[1]] if p.breaks or not p.aside]
    return " ".join("".join(parts).split())


def fit_pages(pages: DataFrame, sample: int = 2000, max_places: int = 1000) -> PageModel:
    """Learn from at most ``sample`` pages that mark their article with an ``article`` or ``main`` element.

    They are those with the smallest hashes of their ids.  A word's worth in an
    element is the logarithm of how much more often such words are in articles
    than outside, kept between -1 and 1; a tag costs up to 1 by its share outside.
    Words in links count apart from others.  Boxes beside the text are never
    scored, so of them only the links teach: those of menus without a name look alike.
    """
    marked = pages.filter(F.lower("html").rlike("<(article|main)[ >]"))
    chosen = marked.select(F.col("page_id").alias("chosen_id")).orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(sample)
    texts = pages.join(F.broadcast(chosen), F.col("page_id") == F.col("chosen_id")).select("html")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen: Counter = Counter()
            for page in frame["html"].dropna():
                inside = False
                for p in pieces_of(page):
                    if p.words and (not p.aside or p.place.endswith(" link")):
                        seen[("word", p.place, p.article and not p.aside)] += p.words
                        inside = p.article
                    elif not p.text and not p.aside:
                        seen[("tag", p.place, inside)] += 1
            yield pd.DataFrame([(*k, v) for k, v in seen.items()], columns=["kind", "place", "inside", "n"])

    counted = texts.mapInPandas(count, "kind string, place string, inside boolean, n long").groupBy("kind", "place")
    counted = counted.agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("article"),
        F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("other"),
    )
    words, tags = {}, {}
    for r in counted.orderBy(F.desc(F.col("article") + F.col("other")), "kind", "place").limit(max_places).collect():
        if r["kind"] == "word":
            words[r["place"]] = max(-1.0, min(1.0, math.log((r["article"] + 1) / (r["other"] + 1))))
        else:
            tags[r["place"]] = max(0.01, r["other"] / (r["article"] + r["other"]))
    return PageModel(words, tags)


def extract_text(pages: DataFrame, model: PageModel, column: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in ``column``, which replaces a column of that name."""

    @F.pandas_udf("string")
    def text(series: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, model) for page in series], dtype=object)

    return pages.withColumn(column, text("html"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, fit_pages(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
