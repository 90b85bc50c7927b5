"""Main text of web pages, from flat text blocks and a small decision tree.

A page becomes a list of text blocks. A block is described by its own and its neighbours' word counts
and link densities, and by whether page furniture or an article encloses it. The tree that sorts
content from furniture is grown from the labelled table below.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm import tables

#: Tags that stay inside a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
FURNITURE_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer form gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that make furniture of a longer name too, as in ``post-comments``, ``comment-list`` or ``site-header``,
#: unless the name only says what its element has, or is about the header of an article.
FURNITURE_WORDS = frozenset("comment comments footer header".split())
HAVING = frozenset("closed disabled enabled has no off on open with without".split())
ARTICLE_TAGS = frozenset(("article", "main"))
ARTICLE_NAMES = frozenset("article entry main post story".split())

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NO_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)

#: Labelled blocks: words and link share of the block before, the block itself and the block after;
#: whether furniture and whether an article encloses it; whether it is main text.
LABELLED = (
    # before    block       after       furniture, article, main text
    (0, 0.0, 1, 1.0, 1, 1.0, 1, 0, 0),
    (1, 1.0, 2, 1.0, 1, 1.0, 1, 0, 0),
    (2, 1.0, 9, 0.0, 12, 0.0, 1, 0, 0),
    (80, 0.0, 14, 0.0, 0, 0.0, 1, 0, 0),
    (60, 0.0, 45, 0.0, 30, 0.0, 1, 1, 0),
    (35, 0.0, 120, 0.0, 8, 0.0, 1, 0, 0),
    (40, 0.0, 3, 0.0, 25, 0.0, 1, 1, 0),
    (12, 0.0, 60, 0.1, 40, 0.0, 1, 1, 0),
    (9, 0.0, 11, 0.0, 70, 0.0, 0, 1, 1),
    (1, 1.0, 6, 0.0, 2, 0.0, 0, 1, 1),
    (70, 0.0, 1, 0.0, 55, 0.0, 0, 1, 1),
    (2, 0.0, 2, 0.0, 3, 0.0, 0, 1, 1),
    (55, 0.0, 140, 0.1, 0, 0.0, 0, 1, 1),
    (90, 0.1, 30, 0.3, 14, 0.0, 0, 1, 1),
    (12, 0.0, 4, 0.0, 14, 0.0, 0, 1, 1),
    (1, 1.0, 7, 1.0, 60, 0.0, 0, 1, 1),
    (4, 1.0, 8, 1.0, 7, 1.0, 0, 1, 1),
    (2, 1.0, 6, 1.0, 6, 1.0, 0, 1, 1),
    (0, 0.0, 4, 1.0, 30, 0.0, 0, 1, 1),
    (60, 0.0, 18, 1.0, 45, 0.0, 0, 1, 1),
    (50, 0.0, 9, 1.0, 12, 1.0, 0, 1, 1),
    (8, 1.0, 11, 1.0, 9, 0.9, 0, 1, 1),
    (12, 1.0, 7, 0.9, 0, 0.0, 0, 1, 1),
    (8, 0.0, 60, 0.0, 75, 0.0, 0, 0, 1),
    (60, 0.0, 90, 0.1, 40, 0.0, 0, 0, 1),
    (75, 0.0, 35, 0.0, 6, 0.5, 0, 0, 1),
    (60, 0.0, 24, 0.0, 50, 0.0, 0, 0, 1),
    (2, 1.0, 40, 0.0, 60, 0.0, 0, 0, 1),
    (45, 0.0, 5, 0.0, 50, 0.0, 0, 0, 1),
    (50, 0.0, 8, 0.0, 65, 0.0, 0, 0, 1),
    (0, 0.0, 50, 0.0, 2, 0.0, 0, 0, 1),
    (60, 0.0, 40, 0.1, 0, 0.0, 0, 0, 1),
    (3, 0.0, 70, 0.0, 1, 1.0, 0, 0, 1),
    (1, 1.0, 30, 0.0, 4, 0.0, 0, 0, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0),
    (48, 0.0, 2, 1.0, 5, 1.0, 0, 0, 0),
    (2, 1.0, 5, 1.0, 2, 1.0, 0, 0, 0),
    (5, 1.0, 12, 1.0, 5, 1.0, 0, 0, 0),
    (5, 1.0, 5, 1.0, 0, 0.0, 0, 0, 0),
    (1, 1.0, 3, 1.0, 70, 0.0, 0, 0, 0),
    (3, 0.7, 8, 0.6, 5, 1.0, 0, 0, 0),
    (2, 1.0, 6, 0.0, 2, 1.0, 0, 0, 0),
    (4, 0.0, 5, 0.0, 3, 0.0, 0, 0, 0),
    (60, 0.0, 9, 0.0, 0, 0.0, 0, 0, 0),
    (40, 0.0, 20, 0.8, 10, 0.9, 0, 0, 0),
    (0, 0.0, 4, 0.0, 3, 1.0, 0, 0, 0),
)


class Block(NamedTuple):
    text: str
    words: int
    link_share: float
    furniture: bool
    article: bool


class Element(NamedTuple):
    tag: str
    parent: int
    furniture: bool
    article: bool
    hidden: bool


def _is_furniture(name: list[str]) -> bool:
    """Whether the words of a class, id or role name page furniture."""
    if not name or FURNITURE_NAMES.issuperset(name):
        return bool(name)
    strong = FURNITURE_WORDS.intersection(name)
    own_header = strong == {"header"} and not ARTICLE_NAMES.isdisjoint(name)
    return bool(strong) and HAVING.isdisjoint(name) and not own_header


def _element(tag: str, attributes: str, parent: int, around: Element) -> Element:
    """An element inside ``around``. Only its own tag and names make it furniture."""
    given: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        given.setdefault(name.lower(), "".join(value).lower())
    names = [re.findall("[a-z]+", name) for key in ("class", "id", "role") for name in given.get(key, "").split()]
    article = around.article or tag in ARTICLE_TAGS or any(not ARTICLE_NAMES.isdisjoint(n) for n in names)
    # "sidebar" and "cookie-banner" are furniture, "has-sidebar" isn't.
    named = tag not in ("html", "body", *ARTICLE_TAGS) and any(map(_is_furniture, names))
    furniture = named or tag in FURNITURE_TAGS or (tag == "header" and not around.article)
    hidden = "hidden" in given and given["hidden"] != "until-found" or bool(NO_DISPLAY.search(given.get("style", "")))
    return Element(tag, parent, furniture, article, around.hidden or hidden)


def _in_furniture(elements: list[Element], words: list[int]) -> list[bool]:
    """Whether each element is or lies in furniture. ``words`` are those directly in each element.

    What holds the page's main element or article isn't furniture, nor is a form around most words.
    """
    words = words.copy()
    for k in range(len(elements) - 1, 0, -1):
        words[elements[k].parent] += words[k]
    own = [e.furniture and not (e.tag == "form" and 2 * words[k] > words[0]) for k, e in enumerate(elements)]

    def spread() -> list[bool]:
        inside = own.copy()
        for k, e in enumerate(elements):
            inside[k] |= inside[e.parent]
        return inside

    inside = spread()
    for tag in ("main", "article"):
        if held := [k for k, e in enumerate(elements) if e.tag == tag]:
            k = max(held, key=lambda k: (not inside[k], words[k]))
            if not inside[k]:
                return inside
            while k:
                k = elements[k].parent
                own[k] = False
            return spread()
    return inside


def blocks(page: str | None) -> list[Block]:
    """Text blocks of a page in order, with character references decoded and white space collapsed."""
    page = page or ""
    found: list[tuple[str, int, float, int]] = []
    elements = [Element("", 0, False, False, False)]
    own_words, open_elements = [0], [0]
    parts: list[str] = []
    linked, at = 0, 0
    in_link = 0  # how many elements were open when the link began

    def finish() -> None:
        nonlocal linked
        words = html.unescape("".join(parts)).split()
        if words:
            k = open_elements[-1]
            if not elements[k].hidden:
                found.append((" ".join(words), len(words), min(1.0, linked / len(words)), k))
                own_words[k] += len(words)
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if in_link:
            linked += len(text.split())

    for m in MARKUP.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            in_link = 0 if m[2] else len(open_elements)
        if tag == "br":
            parts.append(" ")
        if not tag or tag in INLINE:
            continue
        finish()
        if m[2]:
            for depth in range(len(open_elements) - 1, 0, -1):
                if elements[open_elements[depth]].tag == tag:
                    del open_elements[depth:]
                    # A link ends with the element around it, but not with those inside it.
                    in_link = in_link if depth >= in_link else 0
                    break
        elif tag not in VOID and not m[4].endswith("/"):
            parent = open_elements[-1]
            open_elements.append(len(elements))
            elements.append(_element(tag, m[4], parent, elements[parent]))
            own_words.append(0)
    add(page[at:])
    finish()
    furniture = _in_furniture(elements, own_words)
    return [Block(text, n, share, furniture[k], elements[k].article) for text, n, share, k in found]


def grow(rows: list[tuple], depth: int = 6) -> tuple | float:
    """Decision tree by Gini impurity: ``(feature, threshold, at most, above)`` or the share of ones."""
    ones = sum(r[-1] for r in rows)
    if depth == 0 or ones in (0, len(rows)):
        return ones / len(rows)

    def impurity(part: list[tuple]) -> float:
        share = sum(r[-1] for r in part) / len(part)
        return len(part) * share * (1 - share)

    splits = []
    for feature in range(len(rows[0]) - 1):
        values = sorted({r[feature] for r in rows})
        for low, high in zip(values, values[1:]):
            middle = (low + high) / 2
            sides = [r for r in rows if r[feature] <= middle], [r for r in rows if r[feature] > middle]
            splits.append((sum(map(impurity, sides)), feature, middle, *sides))
    if not splits:
        return ones / len(rows)
    _, feature, middle, below, above = min(splits, key=lambda s: s[:3])
    return feature, middle, grow(below, depth - 1), grow(above, depth - 1)


def is_main(tree: tuple | float, features: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, middle, below, above = tree
        tree = below if features[feature] <= middle else above
    return tree >= 0.5


def main_text(page: str | None, tree: tuple | float) -> str:
    """Main text of a page: its content blocks, one per line.

    A page on which no block qualifies, such as a single sentence, gives what is neither furniture nor a link.
    """
    found = blocks(page)
    around = [(0, 0.0), *((b.words, b.link_share) for b in found), (0, 0.0)]
    kept = [
        b.text
        for i, b in enumerate(found)
        if is_main(tree, (*around[i], *around[i + 1], *around[i + 2], b.furniture, b.article))
    ]
    return "\n".join(kept or [b.text for b in found if not b.furniture and b.link_share < 0.5])


def extract(pages: DataFrame, page_id: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every row of ``pages``.

    Null, empty and furniture-only pages have an empty text.
    """
    tree = grow(list(LABELLED))

    @F.pandas_udf("string")
    def text_of(sources: pd.Series) -> pd.Series:
        return sources.map(lambda s: main_text(s, tree)).astype(object)

    return pages.select(
        F.col(page_id).alias("page_id"), F.col(url).alias("url"), text_of(F.col(source)).alias("text")
    ).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract(tables.read(spark, tables_dir, "pages"))
