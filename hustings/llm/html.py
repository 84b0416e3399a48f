"""Main text of web pages: text-to-tag ratios of lines, smoothed and clustered.

A page is read as a stream of parser events and cut into lines at block
elements.  Lines with much text and few tags around them form the content; a
Gaussian smooths the ratios so that short lines amid text stay with it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby s samp small span strike strong "
              "sub sup time tt u var wbr".split())
_OUTSIDE = set("head title nav footer aside script style noscript template iframe object svg canvas button select "
               "textarea dialog menu audio video".split())
_ROLES = set("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar form".split())
#: Words in a class or id that often mark parts around an article, but also wrappers of whole pages.
_AROUND = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies "
              "consent gdpr notice notices alert popup modal overlay newsletter subscribe signup login share sharing social "
              "sidebar widget menu nav navbar navigation breadcrumb breadcrumbs footer masthead comment comments disqus "
              "respond replies related recommended pagination pager toolbar".split())
_BODY = {"article", "main"}
_HEADINGS = {f"h{i}" for i in range(1, 7)}
_TAG_START = re.compile(r"<[A-Za-z/!?]")
_WORD = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
_SIGMA = 1.5
#: Lines in an article are prose rather than links from so many characters a tag, or with so few tags.
_PROSE, _PLAIN_TAGS = 10, 3
#: A marked element with so many times the text outside marked elements wraps the content.
_WRAPS = 10


@dataclass
class _Line:
    body: int
    heading: bool
    tags: int
    marks: tuple[int, ...]
    in_table: bool
    parts: list[str] = field(default_factory=list)


class _Lines(HTMLParser):
    """Collects lines of text outside boilerplate elements, with the tags since the line before."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []
        self.names: Counter[str] = Counter()
        #: Open elements that may be around the content, and those that hold its title.
        self.marks: tuple[int, ...] = ()
        self.marked = 0
        self.titled: set[int] = set()
        self.outside = self.bodies = self.body = self.headers = self.headings = self.tags = 0
        self.depth_of_body = 0
        self.lines: list[_Line] = []
        self.fresh = True

    def _around(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in _OUTSIDE or tag == "header" and not self.depth_of_body:
            return True
        if tag in ("html", "body", "main") or not attrs:
            return False
        given = dict(attrs)
        return (given.get("role") or "").lower() in _ROLES or "hidden" in given

    def _mark(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether the element may be around the content; its text decides in the end."""
        if tag == "form":
            return True
        if tag in ("html", "body") or tag in _BODY or not attrs:
            return False
        given = dict(attrs)
        return any(w.lower() in _AROUND for w in _WORD.findall(f"{given.get('class') or ''} {given.get('id') or ''}"))

    def _count(self, tag: str, by: int) -> None:
        self.names[tag] += by
        if tag in _BODY:
            self.depth_of_body += by
        elif tag == "header":
            self.headers += by
        elif tag in _HEADINGS:
            self.headings += by

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += not self.outside
        if tag not in _INLINE:
            self.fresh = True
        if tag in _VOID:
            return
        if tag in ("p", "li", "td", "tr", "option") and self.open and self.open[-1][0] == tag:
            self._close()
        around = self._around(tag, attrs)
        if tag in _BODY and not self.depth_of_body and not self.outside:
            self.bodies += 1
            self.body = self.bodies
        mark = not around and not self.outside and self._mark(tag, attrs)
        if mark:
            self.marked += 1
            self.marks += (self.marked,)
        elif tag in ("h1", "main") and not self.outside:
            self.titled.update(self.marks[-1:])
        self.open.append((tag, around, mark))
        self.outside += around
        self._count(tag, 1)

    def _close(self) -> None:
        tag, around, mark = self.open.pop()
        if mark:
            # Tags inside do not weigh on the text that follows.
            self.marks, self.tags = self.marks[:-1], 0
        self.outside -= around
        self._count(tag, -1)
        if not self.depth_of_body:
            self.body = 0

    def handle_endtag(self, tag: str) -> None:
        self.tags += not self.outside
        if tag not in _INLINE:
            self.fresh = True
        if self.names[tag]:
            while self.open[-1][0] != tag:
                self._close()
            self._close()

    def handle_data(self, data: str) -> None:
        # Inside an article, a header gives its headings but not its by-lines.
        if self.outside or self.headers and not self.headings:
            return
        if self.fresh or not self.lines:
            if not data.strip():
                return
            self.lines.append(_Line(self.body, self.headings > 0, self.tags, self.marks, self.names["table"] > 0))
            self.fresh, self.tags = False, 0
        self.lines[-1].parts.append(data)


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to the content: smoothed ratio above a threshold.

    The ratios' standard deviation is the usual threshold; pages of few lines
    need a lower one, so half of it or of the mean is taken.
    """
    reach = int(3 * _SIGMA)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / _SIGMA) ** 2)
    padded = np.pad(ratios, reach, mode="edge")
    smooth = np.convolve(padded, kernel / kernel.sum(), "valid")
    chosen = smooth >= min(ratios.std(), ratios.mean()) / 2
    return chosen if chosen.any() else np.ones(len(ratios), bool)


def _without_surroundings(lines: list[tuple[_Line, str]], titled: set[int]) -> list[tuple[_Line, str]]:
    """The lines outside marked elements; those that hold a title or nearly all text are wrappers and count as unmarked."""
    wrappers = set(titled)
    while True:
        sizes: dict[int, int] = {}
        for x, t in lines:
            # The outermost mark that still counts.
            mark = next((m for m in x.marks if m not in wrappers), 0)
            sizes[mark] = sizes.get(mark, 0) + len(t)
        plain = sizes.pop(0, 0)
        largest = max(sizes, key=sizes.__getitem__, default=0)
        if not largest or sizes[largest] <= _WRAPS * plain:
            return [(x, t) for x, t in lines if wrappers.issuperset(x.marks)]
        wrappers.add(largest)


def main_text(html: str | None) -> str:
    """The content of a page as one line of text; empty for null and for pages without text.

    The smoothed ratios choose lines all over the page.  Article and main elements
    are a hint: in them, plain prose, tables and lines near chosen ones stay too, and text outside them
    counts only if there is more of it.  Outside, all from the first content line
    to the last is taken, with the headings right before.
    """
    parser = _Lines()
    page = html or ""
    # A tag that never ends holds no text, and looking for its end again and again takes very long.
    ended = page.rfind(">") + 1
    broken = _TAG_START.search(page, ended)
    parser.feed(page[: broken.start()] if broken else page)
    parser.close()
    lines = [(x, " ".join("".join(x.parts).split())) for x in parser.lines]
    lines = _without_surroundings(lines, parser.titled)
    if not lines:
        return ""
    size = np.array([len(t) for _, t in lines], float)
    tags = np.array([max(x.tags, 1) for x, _ in lines])
    ratios = size / tags
    chosen = content_lines(ratios)
    bodies = np.array([x.body for x, _ in lines])
    tables = np.array([x.in_table for x, _ in lines])
    inside = chosen & (bodies > 0)
    kept = np.isin(bodies, bodies[inside]) & ((ratios >= _PROSE) | (tags <= _PLAIN_TAGS) | tables)
    reach = int(3 * _SIGMA)
    for step in range(-reach, reach + 1):
        places = np.flatnonzero(inside) + step
        places = places[(places >= 0) & (places < len(lines))]
        kept[places[bodies[places] == bodies[places - step]]] = True
    outside = np.flatnonzero(chosen & (bodies == 0))
    if len(outside) and size[outside].sum() > size[inside].sum():
        first, last = outside[0], outside[-1]
        while first and lines[first - 1][0].heading:
            first -= 1
        kept[first : last + 1] |= bodies[first : last + 1] == 0
    return " ".join(t for (_, t), k in zip(lines, kept, strict=True) if k)


def extract_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of every page; a column of that name is replaced."""

    @F.pandas_udf("string")
    def of(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None)

    return pages.withColumn(name, of(F.col(html)))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Main text and its length for every page of the source folder."""
    pages = extract_text(spark.read.parquet(f"{source}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
