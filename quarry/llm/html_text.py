"""Main text of web pages by scoring the tree of their elements.

Every block of text is a paragraph that earns points for its length and its commas.  It
passes them to the elements around it, fewer the further out they are, and an element's
points are discounted by the share of its text that lies in links.  The element with the
most points holds the article.  Where it lies inside a marked article, that is taken
whole; else its siblings stay if they hold running text as well.

Elements that say by their name, role, class or id that they are no part of an article
(menus, adverts, forms, reader comments and so on) are left out beforehand with all they
hold, as are scripts, styles and comments in the markup.

Unclosed and misplaced tags, unknown character references and cut-off pages are read as
browsers do, near enough.  A NULL or empty page, or one without text outside such
elements, has an empty text.  Every row gives one row, repeated ones too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Elements whose content is never shown as text.
UNREAD = "script|style|title|template|noscript|textarea|select|svg|math|iframe|object|canvas|audio|video"
#: A comment, an unread element with its content, a declaration, or a tag (end mark, name, attributes).
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNREAD})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)""", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""",
                       re.IGNORECASE)
#: Elements that stand in a line of text; all others begin and end blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base basefont col embed hr img input keygen link meta param source track wbr br".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Open elements that the start of another ends; the start of any other block ends a paragraph.
ENDS = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "tr": {"p", "tr", "td", "th"},
        "td": {"p", "td", "th"}, "th": {"p", "td", "th"}} | {h: {"p", *HEADINGS} for h in HEADINGS}
#: Elements outside the article by their name.
OUTSIDE = frozenset("nav aside footer form button dialog menu fieldset".split())
#: Roles of elements outside the article.
OUTSIDE_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar "
                          "toolbar form".split())
#: Words in classes and ids of elements outside the article.
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsense breadcrumb breadcrumbs comment comments commentlist "
    "consent cookie cookies copyright disclaimer disqus flyout footer gdpr hidden login menu "
    "modal nav navbar navigation newsletter notice notification overlay pager pagination popup promo promotion "
    "recommended related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe "
    "subscription teaser toolbar topbar widget".split())
#: Such words that count outside marked articles only, unless a word of the second kind stands beside them.
HEADER_WORDS = frozenset("banner header masthead".split())
ARTICLE_WORDS = frozenset("article content entry post story".split())
#: Elements that are never left out by their class, as pages mark their layout there.
FRAMES = frozenset("html body main".split())
ARTICLES = frozenset("article main".split())
#: Elements that hold running text.
RUNNING_TEXT = frozenset("p pre blockquote li dt dd td th figcaption".split()) | HEADINGS
WORD = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
#: Levels that points are passed up, and the share of text in links from which a sibling goes.
LEVELS, MOST_LINKS = 5, 0.5


class _Page:
    """Elements of a page as lists, outer ones first, and its blocks of text in order."""

    def __init__(self, source: str):
        self.name, self.parent, self.outside = [""], [0], [False]  # the first stands for the page
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self._open: list[int] = [0]
        self._count: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        at = 0
        for m in MARKUP.finditer(source):
            self._read(source[at:m.start()])
            at = m.end()
            if m[3]:
                self._tag(m[3].lower(), bool(m[2]), m[4])
        self._read(source[at:])
        self._end_block()

    def _read(self, text: str) -> None:
        if text:
            self._pieces.append(text)
            self._linked += len(text) * self._in_link

    def _tag(self, name: str, end: bool, attributes: str) -> None:
        if name == "br":
            self._pieces.append(" ")
        elif name == "a":
            self._in_link = not end
        elif name not in INLINE:
            self._end_block()
            if end:
                while self._count[name] and self._close() != name:
                    pass
            elif name not in VOID:
                self._start(name, attributes)

    def _start(self, name: str, attributes: str) -> None:
        ended = ENDS.get(name, {"p"})
        for i in range(len(self._open) - 1, 0, -1):
            inner = self.name[self._open[i]]
            if inner in ended:
                while len(self._open) > i:
                    self._close()
            elif inner not in RUNNING_TEXT:
                break
        above = self._open[-1]
        self.outside.append(self.outside[above] or self._is_outside(name, attributes))
        self._open.append(len(self.name))
        self._count[name] += 1
        self.parent.append(above)
        self.name.append(name)

    def _close(self) -> str:
        name = self.name[self._open.pop()]
        self._count[name] -= 1
        self._in_link = False
        return name

    def _is_outside(self, name: str, attributes: str) -> bool:
        in_article = any(self._count[a] for a in ARTICLES)
        if name in OUTSIDE or (name == "header" and not in_article):
            return True
        if name in FRAMES or not attributes:
            return False
        for m in ATTRIBUTE.finditer(attributes):
            kind, value = m[1].lower(), (m[2] or m[3] or m[4] or "")
            if kind == "hidden" or (kind == "aria-hidden" and value.lower() == "true"):
                return True
            if kind == "role" and value.lower() in OUTSIDE_ROLES:
                return True
            if kind in ("class", "id") and name not in HEADINGS:
                words = {w.lower() for w in WORD.findall(value)}
                if words & OUTSIDE_WORDS or (words & HEADER_WORDS and not in_article and not words & ARTICLE_WORDS):
                    return True
        return False

    def _end_block(self) -> None:
        if self._pieces and not self.outside[self._open[-1]]:
            text = "".join(self._pieces)
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                self.blocks.append((self._open[-1], text, self._linked))
        self._pieces, self._linked = [], 0


def _best(page: _Page) -> int:
    """The element with the most points."""
    points: dict[int, float] = {}
    length: dict[int, int] = {}
    linked: dict[int, int] = {}
    for element, text, in_links in page.blocks:
        earned = 1 + text.count(",") + min(len(text) / 100, 3)
        # Text that stands straight in a container is a paragraph of that container.
        e = page.parent[element] if page.name[element] in RUNNING_TEXT else element
        for level in range(1, LEVELS + 1):
            points[e] = points.get(e, 0) + earned / level
            length[e] = length.get(e, 0) + len(text)
            linked[e] = linked.get(e, 0) + min(in_links, len(text))
            if not e:
                break
            e = page.parent[e]
    return max(points, key=lambda e: (points[e] * (1 - linked[e] / length[e]), -e))


def main_text(source: str | None) -> str:
    """The blocks of the article in page order, joined by line feeds."""
    page = _Page(source or "")
    if not page.blocks:
        return ""
    kept = {best := _best(page)}
    e = best
    while e and page.name[e] not in ARTICLES:
        e = page.parent[e]
    if e:
        kept = {e}
    elif best:
        # Which child of the best element's parent each element lies in; 0 for none.
        child = [0] * len(page.name)
        for e in range(1, len(child)):
            child[e] = e if page.parent[e] == page.parent[best] else child[page.parent[e]]
        length, linked, running = Counter(), Counter(), set()
        for e, text, in_links in page.blocks:
            length[child[e]] += len(text)
            linked[child[e]] += in_links
            if page.name[e] in RUNNING_TEXT:
                running.add(child[e])
        kept |= {e for e in running if e and linked[e] <= MOST_LINKS * length[e]}
    inside = [e in kept for e in range(len(page.name))]
    for e in range(1, len(inside)):
        inside[e] |= inside[page.parent[e]]
    return "\n".join(text for e, text, _ in page.blocks if inside[e])


def extract(pages: DataFrame, source: str | Column = "html") -> DataFrame:
    """``row, text`` per page: the given row and the article in its ``source``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(value.as_py()) for value in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    rows = pages.select(F.struct("*").alias("row"), (F.col(source) if isinstance(source, str) else source).alias("html"))
    return rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("text", T.StringType())]))
