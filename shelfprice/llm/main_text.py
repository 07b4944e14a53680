"""The main text of web pages: the article without what surrounds it.

A streaming parser cuts a page into lines of text, one per block element, and
counts each line's characters and tags.  Running text has many characters per
tag, menus and forms have few.  The ratios are smoothed with a Gaussian, so
that a short paragraph between long ones counts as text, and the lines above
one standard deviation are selected.  They point out the region to take: the
article element that holds most of the selected text, or else the smallest
element around all of it.  From that region every line is kept, however
short, except those in elements that are never part of an article (menus,
footers, notices, adverts, forms, reader comments).
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import bound_batches

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start a new line of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
# Elements that can be a region.
REGION_TAGS = frozenset("article body div main section table td ul ol dl".split())
# Elements that are never part of an article.
OUTSIDE_TAGS = frozenset(
    "aside button dialog footer iframe menu nav noscript object option script select style svg template textarea "
    "title".split())
# Words in an element's class, id or role that mark it as no part of an article.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo banner cookie cookies consent gdpr "
    "notice popup modal newsletter subscribe sidebar complementary menu nav navbar navigation breadcrumb breadcrumbs "
    "pagination footer contentinfo share sharing social related recommended widget".split())
COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())
HEADER_NAMES = frozenset(["header", "masthead"])
# First words of names that describe a layout, such as "has-sidebar".
LAYOUT_WORDS = frozenset(["has", "no", "with", "without"])
# Tags that an end tag of another element cannot close.
SCOPES = frozenset(["table", "td", "th", "caption"])

INSIDE, IN_FORM, OUTSIDE = 0, 1, 2
KERNEL = np.exp(-0.5 * np.arange(-2, 3) ** 2)


class _Element:
    __slots__ = ("tag", "state", "firm", "region")

    def __init__(self, tag: str, state: int, firm: bool, region: int):
        self.tag, self.state, self.firm, self.region = tag, state, firm, region


class PageLines(HTMLParser):
    """Lines of text with their measures, in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.open_tags: Counter = Counter()
        self.states = [0, 0, 0]
        self.parents, self.kinds = [0], ["page"]
        self.lines: list[tuple[str, int, int, bool, int]] = []
        self.parts: list[str] = []
        self.tags = self.linked = 0

    def end_line(self) -> None:
        """Close the current line: its text, tags, characters in links, whether it is in a form, and its region."""
        text = " ".join("".join(self.parts).split())
        if text:
            region = self.open[-1].region if self.open else 0
            self.lines.append((text, self.tags, self.linked, self.states[IN_FORM] > 0, region))
            self.tags = 0
        self.parts, self.linked = [], 0

    def _state(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[int, bool]:
        """Whether an element is outside the article, and whether an article within it cannot change that."""
        if tag in OUTSIDE_TAGS:
            return OUTSIDE, tag not in ("nav", "title")
        if tag in ("html", "body", "main"):
            return INSIDE, False
        names = set()
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                for name in value.lower().split():
                    words = re.split(r"[^a-z]+", name)
                    if words[0] not in LAYOUT_WORDS:
                        names.update(words)
        if names & COMMENT_NAMES:
            return OUTSIDE, True
        if tag != "article" and names & OUTSIDE_NAMES:
            return OUTSIDE, False
        in_article = self.open_tags["article"] or self.open_tags["main"]
        if not in_article and (tag == "header" or (tag != "article" and names & HEADER_NAMES)):
            return OUTSIDE, False
        return (IN_FORM if tag == "form" else INSIDE), False

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self.end_line()
            if self.open_tags["p"]:
                self._close("p")
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        self.tags += 1
        if tag in VOID_TAGS:
            return
        state, firm = self._state(tag, attrs)
        if tag in ("article", "main") and state == INSIDE:
            # Only a wrapper, or an element whose end is missing, has the article inside.
            for element in self.open:
                if element.state and not element.firm:
                    self.states[element.state] -= 1
                    element.state = INSIDE
        region = self.open[-1].region if self.open else 0
        if tag in REGION_TAGS:
            self.parents.append(region)
            self.kinds.append(tag)
            region = len(self.parents) - 1
        self.open.append(_Element(tag, state, firm, region))
        self.open_tags[tag] += 1
        self.states[state] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.end_line()
        self.tags += 1
        if self.open_tags[tag]:
            self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` with all in it, unless a table part or, for text tags, a block is between."""
        at = len(self.open) - 1
        while self.open[at].tag != tag:
            between = self.open[at].tag
            if between in SCOPES and tag != "table" or tag not in REGION_TAGS and between in REGION_TAGS \
                    and tag not in OUTSIDE_TAGS and tag not in ("html", "form", "header"):
                return
            at -= 1
        for element in self.open[at:]:
            self.open_tags[element.tag] -= 1
            self.states[element.state] -= 1
        del self.open[at:]

    def handle_data(self, data):
        if self.states[OUTSIDE]:
            return
        self.parts.append(data)
        if self.open_tags["a"]:
            self.linked += len(data.strip())

    def updatepos(self, i, j):
        """Leave out the count of source lines, which nothing here needs."""
        return j

    def parse_marked_section(self, i, report=1):
        """Treat every marked section as a comment, also one of an unknown kind."""
        return self.parse_bogus_comment(i)


def _complete(html: str) -> str:
    """A page without the tag or comment that its end cuts off."""
    comment = html.rfind("<!--")
    if comment > html.rfind("-->"):
        html = html[:comment]
    tag = html.rfind("<")
    if tag > html.rfind(">") and re.match(r"<[/!?a-zA-Z]|<$", html[tag:tag + 2]):
        html = html[:tag]
    return html


def _selected(chars: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Lines whose smoothed ratio of characters to tags is at least one standard deviation."""
    ratios = chars / np.maximum(tags, 1)
    weights = np.convolve(np.ones(len(ratios)), KERNEL)[2:-2]
    smooth = np.convolve(ratios, KERNEL)[2:-2] / weights
    return smooth >= smooth.std()


def _region(page: PageLines, regions: np.ndarray, weight: np.ndarray) -> set[int]:
    """The regions to take, from the weight of the selected text in each line."""
    total = weight.sum()
    held = np.bincount(regions, weight, len(page.parents))
    for node in range(len(held) - 1, 0, -1):
        held[page.parents[node]] += held[node]
    for kind in ("article", "main"):
        found = [n for n, k in enumerate(page.kinds) if k == kind and held[n]]
        outer = {n for n in found if not _inside(page.parents, n, found)}
        if outer and 2 * sum(held[n] for n in outer) >= total:
            return outer
    return {int(max(np.flatnonzero(held == total)))}


def _inside(parents: list[int], node: int, others: list[int]) -> bool:
    others = set(others)
    while node:
        node = parents[node]
        if node in others:
            return True
    return False


def main_text(html: str | None) -> str:
    """The article of one page, blocks separated by line feeds; empty for a page without text."""
    if not html:
        return ""
    page = PageLines()
    page.feed(_complete(html))
    page.close()
    page.end_line()
    lines = page.lines
    free = [line for line in lines if not line[3]]
    if 2 * sum(len(line[0]) for line in free) > sum(len(line[0]) for line in lines):
        lines = free  # otherwise the form is a wrapper around the whole page
    if not lines:
        return ""
    chars = np.array([len(line[0]) for line in lines], np.float64)
    tags, linked, regions = (np.array([line[k] for line in lines]) for k in (1, 2, 4))
    chosen = _selected(chars, tags) & (2 * linked <= chars)
    if not chosen.any():
        chosen[:] = True
    taken = _region(page, regions, np.where(chosen, chars, 0))
    inside = np.zeros(len(page.parents), bool)
    menus = np.bincount(regions, linked, len(inside)) * 2 > np.bincount(regions, chars, len(inside))
    menus &= np.bincount(regions, chosen, len(inside)) == 0
    for node, parent in enumerate(page.parents):
        inside[node] = node in taken or (node > 0 and inside[parent])
    if page.kinds[min(taken)] != "article":
        inside &= ~menus
    return "\n".join(line[0] for line in lines if inside[line[4]])


def extract_main_text(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of every page and its length in code points, ``n_chars``.

    A null or empty page has an empty text.  Markup that is not closed, cut off
    or unknown is read as browsers do, never refused.  Columns of the input
    with the names of the two new ones are replaced; all others stay.
    """
    bound_batches(pages.sparkSession)

    @F.pandas_udf("string")
    def extracted(bodies: pd.Series) -> pd.Series:
        return pd.Series([main_text(html) for html in bodies], dtype=object)

    return pages.withColumn(into, extracted(F.col(html_col))).withColumn("n_chars", F.length(into).cast("long"))
