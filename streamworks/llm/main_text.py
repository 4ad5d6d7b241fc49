"""Main text of web pages by text-to-tag ratios.

A streaming parser turns a page into lines, one per block of text, and counts
the tags within each. Smoothed text-to-tag ratios are split into two clusters;
the element that holds all lines of the upper one holds the article. Every line
of that element outside menus, forms, notices and comments is its text, and so
are the lines around it that are not links. On pages that mark no article, the
text begins at the title over the upper cluster and leaves out bylines, contact
and copyright lines.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
              "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary "
              "table tbody td tfoot th thead tr ul".split())
#: Elements that can hold an article, and those that say so.
_REGIONS = set("html body main article section div td".split())
_ARTICLES = {"main", "article"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never part of an article.
_DROPPED = set("aside button datalist dialog footer head header iframe menu nav noscript object script select style "
               "svg template textarea title".split())
#: Words in class, id or role attributes that mark furniture around an article.
_FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|"
    r"modal|nav\w*|newsletter|notices?|pager|pagination|popup|promo\w*|related|replies|reply|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|toolbar|widget|complementary|search|alert)(?:$|[\s_-])", re.I)
#: Whole lines that name an author, a date, a contact or an owner of rights instead of saying something.
_CREDIT = re.compile(
    r"(?:(?i:posted|published|written|updated|filed)\s+(?:by|on|at|in)\b[^.!?]*|by(?:\s+[A-Z][\w.'-]*){1,4}(?:\s*[,|·-].*)?|"
    r"(?:[Cc]all|[Pp]hone|[Tt]el|[Ee]-?mail|[Cc]ontact)(?:\s+us)?\b[^!?]{0,60}|(?:©|\([Cc]\)|[Cc]opyright\b).*|.*\b[Aa]ll rights reserved\W*)")
#: Names that tell how a page is laid out, not what an element is.
_LAYOUT = re.compile(r"(?<!\S)(?:has|no|with|without)[_-]\S+", re.I)
#: Elements that a head can hold; any other begins the body.
_IN_HEAD = set("base link meta noscript script style template title".split())
#: Elements that a new one of the same kind, or a new block, closes.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}


@dataclass(slots=True)
class Line:
    """One block of text: the regions and the marked elements around it, from the root down."""

    path: list[int]
    marks: tuple[int, ...]
    text: str = ""
    tags: int = 0
    linked: bool = False  # at least half of the text lies in links
    heading: bool = False


@dataclass
class Mark:
    """An element that looks like furniture: a form, or one with a telling name."""

    form: bool
    path: list[int]
    holds: set[str] = field(default_factory=set)


class _Open(NamedTuple):
    """An open element: its region if it is one, whether its text is dropped or linked, and the marks around it."""

    tag: str
    region: int
    dropped: bool
    linked: bool
    marks: tuple[int, ...]


class _Lines(HTMLParser):
    """Collects lines from parser events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.regions: list[str] = []
        self.marks: list[Mark] = []
        self._open: list[_Open] = []
        self._text: list[str] = []
        self._tags = 0
        self._linked = 0

    def _path(self) -> list[int]:
        return [e.region for e in self._open if e.region >= 0]

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append(Line(self._path(), self._open[-1].marks if self._open else (), text, self._tags,
                                   2 * self._linked >= len(text), any(e.tag in _HEADINGS for e in self._open[-3:])))
        self._text, self._tags, self._linked = [], 0, 0

    def _close(self, tag: str) -> None:
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i].tag == tag:
                del self._open[i:]
                return

    def _holder(self, tag: str) -> int:
        """The open element that a new one belongs to: an article's headline stands beside the header around it."""
        last = len(self._open) - 1
        if tag in _HEADINGS:
            for i in range(last, -1, -1):
                if self._open[i].tag == "header" and any(e.tag in _ARTICLES for e in self._open[:i]):
                    return i - 1
                if self._open[i].tag in _DROPPED:
                    break
        return last

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self._open and self._open[-1].tag == "head" and tag not in _IN_HEAD:
            self._close("head")
        if tag in _BLOCKS:
            self._end_line()
            if any(e.tag == "p" for e in self._open):
                self._close("p")
            if self._open and self._open[-1].tag in _CLOSES.get(tag, ()):
                self._open.pop()
        self._tags += 1
        if tag == "br":
            self._text.append(" ")
        if tag in _VOID:
            return
        dropped, linked, around = self._open[self._holder(tag)][2:] if self._open else (False, False, ())
        marks = ""
        if attrs:
            names = dict(attrs)
            marks = " ".join(names.get(k) or "" for k in ("class", "id", "role")).strip()
            dropped = dropped or "hidden" in names or names.get("aria-hidden") == "true"
        if tag in _ARTICLES:
            for i in around:
                self.marks[i].holds.add(tag)
        elif tag == "form" or (marks and tag not in ("html", "body") and _FURNITURE.search(marks)
                               and _FURNITURE.search(_LAYOUT.sub("", marks))):
            around = (*around, len(self.marks))
            self.marks.append(Mark(tag == "form", self._path()))
        self._open.append(_Open(tag, len(self.regions) if tag in _REGIONS else -1,
                                dropped or tag in _DROPPED, linked or tag == "a", around))
        if tag in _REGIONS:
            self.regions.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_line()
        self._tags += 1
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._open and self._open[-1].tag == "head" and data.strip():
            self._close("head")
        last = self._open[-1] if self._open else None
        if not (last and last.dropped):
            self._text.append(data)
            if last and last.linked:
                self._linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_line()


def smoothed(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Ratios averaged with their neighbours by Gaussian weights."""
    reach = np.arange(-3, 4)
    weights = np.exp(-(reach / sigma) ** 2 / 2)
    padded = np.pad(ratios, 3)
    total = np.convolve(np.pad(np.ones(len(ratios)), 3), weights, "valid")
    return np.convolve(padded, weights, "valid") / total


def threshold(values: np.ndarray) -> float:
    """The border between the two clusters of ``values`` (two means, from the extremes)."""
    border = (values.min() + values.max()) / 2
    for _ in range(20):
        low, high = values[values < border], values[values >= border]
        moved = (low.mean() + high.mean()) / 2 if len(low) and len(high) else border
        if moved == border:
            break
        border = moved
    return border


def selected(lines: list[Line]) -> list[Line]:
    """The lines in the upper cluster of smoothed text-to-tag ratios."""
    ratios = smoothed(np.array([len(line.text) / max(1, line.tags) for line in lines]))
    return [line for line, high in zip(lines, ratios >= threshold(ratios)) if high]


def outside_furniture(page: _Lines) -> list[Line]:
    """The lines outside marked elements, where wrappers of the article do not count as marked.

    An element around ``main`` is a wrapper, as is a form around an article.
    While no other article has text outside furniture, so is the next element
    around an ``article`` if no more text was selected outside furniture, and
    any element with nine tenths of the selected text.
    """
    furniture = {i for i, m in enumerate(page.marks) if not ("main" in m.holds or m.form and m.holds)}
    if not furniture or not page.lines:
        return page.lines
    chosen = selected(page.lines)
    weights = [0] * len(page.marks)
    for line in chosen:
        for i in line.marks:
            weights[i] += len(line.text)
    total = sum(len(line.text) for line in chosen)

    def outside() -> tuple[set[int], int]:
        return ({r for line in page.lines if furniture.isdisjoint(line.marks)
                 for r in line.path if page.regions[r] in _ARTICLES},
                sum(len(line.text) for line in chosen if furniture.isdisjoint(line.marks)))

    articles, text = outside()
    for i in sorted(furniture):
        mark = page.marks[i]
        first = mark.holds and weights[i] >= text and not any(page.regions[r] == "article" for r in articles)
        if articles.issubset(mark.path) and (first or weights[i] >= max(1, 0.9 * total)):
            furniture.discard(i)
            articles, text = outside()
    return [line for line in page.lines if furniture.isdisjoint(line.marks)]


def without_surroundings(lines: list[Line], chosen: list[Line]) -> list[Line]:
    """The lines of a page that marks no article, from its title on and without credits.

    The title is the first heading up to the first selected line; pages without
    one keep what comes before. Lines of over 150 characters are never credits.
    """
    places = {id(line): i for i, line in enumerate(lines)}
    first = min((places[id(line)] for line in chosen if id(line) in places), default=0)
    start = next((i for i, line in enumerate(lines[:first + 1]) if line.heading), 0)
    return [line for line in lines[start:] if len(line.text) > 150 or not _CREDIT.fullmatch(line.text)] or lines


def main_text(html: str) -> str:
    """The article of one page: its blocks in page order, joined by line feeds.

    White space within a block becomes one space and character references are
    decoded. The text is that of the outermost ``article`` or ``main`` element
    with all selected lines, or else of the page. Lines of links count only
    inside ``article`` and ``main`` elements or, on pages without them, inside
    the innermost element with all selected lines. Pages without text outside furniture give "".
    """
    parser = _Lines()
    parser.feed(html)
    parser.close()
    lines = outside_furniture(parser)
    if not lines:
        return ""
    chosen = selected(lines)
    shared = set.intersection(*(set(line.path) for line in chosen))
    articles = {region for line in lines for region in line.path if parser.regions[region] in _ARTICLES}
    outer = min(articles & shared, default=None)
    holders = articles or {max(shared, default=-1)}
    kept = [line for line in lines if (outer is None or outer in line.path)
            and (not line.linked or not shared or not holders.isdisjoint(line.path))]
    return "\n".join(line.text for line in (kept if articles else without_surroundings(kept, chosen)))


def extract(html: Column) -> Column:
    """Column form of :func:`main_text`; null pages give an empty text."""
    @F.arrow_udf("string")
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())
    return run(html)
