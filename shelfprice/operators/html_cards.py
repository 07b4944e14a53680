"""Cutting product cards out of captured page bodies (one pass per page).

The page table is read once.  ``mapInPandas`` runs a small streaming HTML
tokenizer (the standard library's ``html.parser``) over each body inside the
task that scanned it and emits compact rows: one *page row* per page (body
hash, card count, parse error) and one *card row* per card with its raw
fields.  Bodies never cross a shuffle; only these rows do.  Everything after
that (SKU, name, pack, price, promotion) is the same native column code that
cleans ready-cut cards.

A card is an element whose ``data-testid`` starts with
``ProductCardWrapper-``.  Inside a card the first ``p`` with
``aria-hidden="true"`` gives the raw title (its text), the first element with
``data-testid="ProductCardAQABrand"`` the brand, the first element whose
``data-testid`` starts with ``promotionBadge-`` the badge (``title`` and text)
and the first ``a`` with an ``href`` the link.  Text is every text node inside
the element, entities decoded, each stripped, empty ones dropped, joined with
no separator.  Comments and script or style content are not markup.
"""

from __future__ import annotations

import hashlib
import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import bound_batches
from ..sources.tables import spread_small_scan

CARD_PREFIX = "ProductCardWrapper-"
BRAND_TESTID = "ProductCardAQABrand"
BADGE_PREFIX = "promotionBadge-"
# Elements that never have content or an end tag.
VOID_TAGS = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                       "param", "source", "track", "wbr"])
# Elements whose content is not document text.
RAW_TEXT_TAGS = frozenset(["script", "style"])

# Pages whose cards a Python worker holds as rows at once.
PAGES_AT_ONCE = 50

PAGE_COLUMNS = ["page_id", "retailer", "run_id", "query_idx", "query", "page_url", "scraped_at",
                "http_status", "error_type"]

PARSED_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("retailer", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("query_idx", T.IntegerType()),
    T.StructField("query", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error_type", T.StringType()),
    T.StructField("is_page", T.BooleanType()),
    T.StructField("body_hash", T.StringType()),
    T.StructField("has_body", T.BooleanType()),
    T.StructField("n_cards", T.IntegerType()),
    T.StructField("parse_error", T.StringType()),
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("testid", T.StringType()),
    T.StructField("brand_text", T.StringType()),
    T.StructField("title_text", T.StringType()),
    T.StructField("badge_title", T.StringType()),
    T.StructField("badge_text", T.StringType()),
    T.StructField("href", T.StringType()),
])


class _Capture:
    """Collects the text of one element (and its descendants)."""

    __slots__ = ("depth", "parts")

    def __init__(self, depth: int):
        self.depth = depth
        self.parts: list[str] = []

    def text(self) -> str:
        return "".join(self.parts)


class _Card:
    __slots__ = ("depth", "testid", "title", "brand", "badge_title", "badge", "href")

    def __init__(self, depth: int, testid: str):
        self.depth = depth
        self.testid = testid
        self.title: _Capture | None = None
        self.brand: _Capture | None = None
        self.badge_title: str | None = None
        self.badge: _Capture | None = None
        self.href: str | None = None

    def row(self) -> tuple:
        title = self.title.text() if self.title is not None else ""
        brand = self.brand.text() if self.brand is not None else None
        badge_text = self.badge.text() if self.badge is not None else None
        badge_title = self.badge_title if self.badge is not None else None
        return (self.testid, brand, title, badge_title, badge_text, self.href)


class CardParser(HTMLParser):
    """Streaming card extractor; ``cards`` lists cards in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.cards: list[_Card] = []
        self.open_cards: list[_Card] = []
        self.captures: list[_Capture] = []
        self.raw_depth: int | None = None
        self.pending: list[str] = []

    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs, self_closing=tag in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs, self_closing=True)

    def _start(self, tag, attrs, self_closing):
        self._end_text()
        a = {}
        for key, value in attrs:
            if key not in a:
                a[key] = value if value is not None else ""
        depth = len(self.stack) + 1
        testid = a.get("data-testid")
        if testid is not None and testid.startswith(CARD_PREFIX):
            card = _Card(depth, testid)
            self.cards.append(card)
            if not self_closing:
                self.open_cards.append(card)
        for card in self.open_cards:
            if card.depth >= depth:
                continue
            if card.title is None and tag == "p" and a.get("aria-hidden") == "true":
                card.title = self._capture(depth, self_closing)
            if card.brand is None and testid == BRAND_TESTID:
                card.brand = self._capture(depth, self_closing)
            if card.badge is None and testid is not None and testid.startswith(BADGE_PREFIX):
                card.badge_title = a.get("title")
                card.badge = self._capture(depth, self_closing)
            if card.href is None and tag == "a" and a.get("href") is not None:
                card.href = a["href"]
        if not self_closing:
            self.stack.append(tag)
            if tag in RAW_TEXT_TAGS and self.raw_depth is None:
                self.raw_depth = depth

    def _capture(self, depth, self_closing) -> _Capture:
        cap = _Capture(depth)
        if not self_closing:
            self.captures.append(cap)
        return cap

    def handle_endtag(self, tag):
        self._end_text()
        if tag not in self.stack:
            return
        while self.stack:
            top = self.stack.pop()
            depth = len(self.stack) + 1
            self._close(depth)
            if top == tag:
                break

    def _close(self, depth):
        if self.raw_depth is not None and self.raw_depth >= depth:
            self.raw_depth = None
        self.captures = [c for c in self.captures if c.depth < depth]
        self.open_cards = [c for c in self.open_cards if c.depth < depth]

    def handle_data(self, data):
        """Collect a text node, which the parser delivers in pieces around a bare ``<``."""
        if self.raw_depth is None and self.captures:
            self.pending.append(data)

    def handle_comment(self, data):
        self._end_text()

    def _end_text(self):
        piece = "".join(self.pending).strip()
        self.pending = []
        if piece:
            for cap in self.captures:
                cap.parts.append(piece)

    def close(self):
        super().close()
        self._end_text()


def parse_cards(html: str) -> list[tuple]:
    """Raw card fields (testid, brand, title, badge title, badge text, href) in document order."""
    parser = CardParser()
    parser.feed(html)
    parser.close()
    return [card.row() for card in parser.cards]


def _parse_batches(batches):
    for pdf in (b.iloc[k:k + PAGES_AT_ONCE] for b in batches for k in range(0, len(b), PAGES_AT_ONCE)):
        out = []
        for rec in pdf.itertuples(index=False):
            page = [getattr(rec, c) for c in PAGE_COLUMNS]
            html = rec.html
            has_body = isinstance(html, str)
            body_hash = hashlib.sha256(html.encode("utf-8", "surrogatepass")).hexdigest() if has_body else None
            cards, error = [], None
            if has_body and rec.http_status == 200:
                try:
                    cards = parse_cards(html)
                except Exception as exc:  # a malformed body becomes a failure row
                    cards, error = [], type(exc).__name__
            out.append(page + [True, body_hash, has_body, len(cards), error,
                               None, None, None, None, None, None, None])
            for pos, fields in enumerate(cards):
                out.append(page + [False, None, None, None, None, pos, *fields])
        frame = pd.DataFrame(out, columns=PARSED_SCHEMA.fieldNames())
        yield frame


# The parser travels to the Python workers by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_pages(pages: DataFrame) -> DataFrame:
    """Page rows and card rows for every captured page, each body parsed once.

    Parsing is CPU-bound Python, so it should run on every core.  A large
    input already arrives as many file splits; only when the scan has fewer
    splits than the cluster has cores (a few large files) are the pages
    spread round-robin first, which moves each body once.  Batches are kept
    short, since a worker holds a whole one with all its bodies.
    """
    bound_batches(pages.sparkSession)
    cols = PAGE_COLUMNS + ["html"]
    slim = pages.select(*cols)
    if not slim.isStreaming:
        slim = spread_small_scan(slim)
    return slim.mapInPandas(_parse_batches, PARSED_SCHEMA)


def page_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("is_page")).select(
        *PAGE_COLUMNS, "body_hash", "has_body", "n_cards", "parse_error")


def card_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("is_page")).select(
        "page_id", "retailer", "run_id", "query_idx", "query", "page_url", "scraped_at",
        "card_pos", "testid", "brand_text", "title_text", "badge_title", "badge_text", "href")
