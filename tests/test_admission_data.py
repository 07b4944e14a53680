"""Admission and extraction over the given tables, against plain Python replays."""

from __future__ import annotations

import html
import re

import duckdb
import pytest

from shelfprice import jobs
from shelfprice.operators import admission as A
from shelfprice.operators import cards as C
from shelfprice.operators.html_cards import card_rows, parse_pages
from shelfprice.schema import CAPTURED_PAGES_SCHEMA
from shelfprice.sources import tables as TB

from .conftest import assert_same_rows, tables_dir

PRICE = re.compile(r"€\s?([0-9]+\.[0-9]{2})")


def _feed_rows(folder):
    return duckdb.sql(
        f"SELECT run_id, query_idx, card_pos, testid, brand_text, title_text "
        f"FROM read_parquet('{folder}/card_feed.parquet')").fetchall()


def _brands(folder):
    return {r[0].lower() for r in duckdb.sql(
        f"SELECT brand FROM read_parquet('{folder}/brands.parquet')").fetchall()}


def replay_admission(rows, brands, cap):
    """The sequential admission loop, run by run, page by page, card by card."""
    runs = {}
    for run, q, pos, testid, brand, title in rows:
        runs.setdefault(run, []).append((q, pos, testid.replace("ProductCardWrapper-", ""), brand, title))
    out = []
    for run, cards in runs.items():
        seen = set()
        pages = {}
        for card in sorted(cards):
            pages.setdefault(card[0], []).append(card)
        for q in sorted(pages):
            kept = 0
            for _, pos, sku, brand, title in pages[q]:
                if sku in seen:
                    continue
                if brands and (brand or "").lower() not in brands:
                    continue
                if PRICE.search(title) is None:
                    continue
                seen.add(sku)
                kept += 1
                if cap is not None and kept > cap:
                    break
                out.append((run, sku, q, pos))
    return out


@pytest.mark.parametrize("cap", [60, 5, 1])
def test_sku_cap_equals_sequential_loop(spark, cap):
    folder = tables_dir("sf0.01")
    cards = C.clean_cards(TB.card_feed(spark, folder))
    eligible = A.eligible_cards(cards, TB.brands(spark, folder))
    got = A.sku_cap(eligible, cap).select("run_id", "sku", "query_idx", "card_pos").collect()
    assert_same_rows(got, replay_admission(_feed_rows(folder), _brands(folder), cap), f"cap {cap}")


def test_first_seen_equals_uncapped_loop(spark):
    folder = tables_dir("odd")
    got = jobs.first_seen_sku(spark, folder).select("run_id", "sku", "query_idx", "card_pos").collect()
    assert_same_rows(got, replay_admission(_feed_rows(folder), _brands(folder), None), "odd")


def test_admission_funnel_adds_up(spark):
    folder = tables_dir("sf0.01")
    funnel = {r["run_id"]: r for r in jobs.admission_funnel(spark, folder).collect()}
    admitted = replay_admission(_feed_rows(folder), _brands(folder), 60)
    per_run = {}
    for run, *_ in admitted:
        per_run[run] = per_run.get(run, 0) + 1
    for run, r in funnel.items():
        assert r["cards"] >= r["branded"] >= r["eligible"] >= r["distinct_eligible"] >= r["admitted"]
        assert r["admitted"] == per_run.get(run, 0)
        assert r["capped"] == r["distinct_eligible"] - r["admitted"]


def _render(rows):
    """A made-up page body holding the given card fields, with decoys a parser must skip."""
    parts = ["<html><body><!-- <div data-testid='ProductCardWrapper-0'>x</div> -->",
             "<script>document.write('<div data-testid=\"ProductCardWrapper-1\">');</script>"]
    for testid, brand, title, badge_title, badge_text, href in rows:
        parts.append(f'<li data-testid="{html.escape(testid)}"><div class="c">')
        if href is not None:
            parts.append(f'<a href="{html.escape(href)}"><img src="i.png"></a>')
        if brand is not None:
            parts.append(f'<span data-testid="ProductCardAQABrand"> {html.escape(brand)} </span>')
        parts.append(f'<p aria-hidden="true">{html.escape(title)}</p>')
        if badge_text is not None or badge_title is not None:
            attr = "" if badge_title is None else f' title="{html.escape(badge_title)}"'
            parts.append(f'<div data-testid="promotionBadge-1"{attr}>{html.escape(badge_text or "")}</div>')
        parts.append("<br></div></li>")
    parts.append("</body></html>")
    return "".join(parts)


def test_extraction_round_trip_over_feed_cards(spark):
    """Cards rendered into pages and cut out again keep their fields."""
    folder = tables_dir("sf0.01")
    rows = duckdb.sql(
        f"SELECT run_id, query_idx, card_pos, testid, brand_text, title_text, badge_title, badge_text, href "
        f"FROM read_parquet('{folder}/card_feed.parquet') ORDER BY run_id, query_idx, card_pos").fetchall()
    pages = {}
    for r in rows:
        pages.setdefault((r[0], r[1]), []).append(r)
    page_rows = []
    expected = []
    for page_id, ((run, q), cards) in enumerate(sorted(pages.items())):
        fields = [tuple(c[3:]) for c in cards]
        page_rows.append((page_id, "shop", run, q, "q", "/s", None, 200, None, _render(fields)))
        for pos, (testid, brand, title, badge_title, badge_text, href) in enumerate(fields):
            # The parser strips each text node, so expected text is stripped too.
            strip = (lambda s: None if s is None else s.strip())
            badge_t = None if badge_title is None and badge_text is None else badge_title
            expected.append((page_id, pos, testid, strip(brand), strip(title), badge_t,
                             "" if badge_text is None and badge_title is not None else strip(badge_text),
                             href))
    df = spark.createDataFrame(page_rows, CAPTURED_PAGES_SCHEMA)
    got = card_rows(parse_pages(df)).select(
        "page_id", "card_pos", "testid", "brand_text", "title_text", "badge_title", "badge_text", "href")
    assert_same_rows(got.collect(), expected, "round trip")


def test_extract_cards_from_captured_pages(spark):
    folder = tables_dir("sf0.01")
    cards = jobs.extract_cards(spark, folder)
    pages = duckdb.sql(
        f"SELECT count(*) FROM (SELECT run_id, query_idx, html, min(page_id) FROM "
        f"read_parquet('{folder}/captured_pages.parquet') WHERE http_status = 200 AND html IS NOT NULL "
        f"GROUP BY ALL)").fetchall()[0][0]
    per_page = cards.groupBy("page_id").count().collect()
    assert 0 < len(per_page) <= pages
    assert cards.filter("sku IS NULL OR name IS NULL").count() == 0
    # Positions run from 0 without gaps on every page.
    gaps = cards.groupBy("page_id").agg({"card_pos": "max", "*": "count"}).collect()
    assert all(r["max(card_pos)"] + 1 == r["count(1)"] for r in gaps)


def test_page_files_read_like_captured_pages(spark, tmp_path):
    """Pages saved as HTML files with a manifest read back as the page table."""
    from shelfprice.operators.pages import extract_cards
    from shelfprice.sources.page_files import read_page_files

    folder = tables_dir("sf0.001")
    pages = duckdb.sql(
        f"SELECT page_id, retailer, run_id, query_idx, query, page_url, scraped_at, http_status, "
        f"error_type, html FROM read_parquet('{folder}/captured_pages.parquet')").fetchall()
    html_dir = tmp_path / "html"
    html_dir.mkdir()
    manifest = []
    for row in pages:
        body = row[-1]
        name = None
        if body is not None:
            name = f"page-{row[0]}.html"
            (html_dir / name).write_text(body, encoding="utf-8")
        manifest.append((*row[:-1], name))
    schema = ("page_id bigint, retailer string, run_id bigint, query_idx int, query string, "
              "page_url string, scraped_at timestamp, http_status int, error_type string, "
              "file_name string")
    read = read_page_files(spark, str(html_dir), spark.createDataFrame(manifest, schema))
    assert read.count() == len(pages)
    by_id = {r["page_id"]: r["html"] for r in read.collect()}
    assert by_id == {row[0]: row[-1] for row in pages}
    assert_same_rows(extract_cards(read).collect(), jobs.extract_cards(spark, folder).collect(), "files")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_admission_funnel_counts_match_direct_counts(spark, folder):
    path = tables_dir(folder)
    cards = jobs.clean_cards(spark, path)
    flagged = A.with_brand_flag(cards, TB.brands(spark, path))
    want = {}
    for r in flagged.collect():
        run = want.setdefault(r["run_id"], [0, 0, 0, set()])
        run[0] += 1
        if r["branded"]:
            run[1] += 1
            if r["base_price"] is not None:
                run[2] += 1
                run[3].add(r["sku"])
    got = {r["run_id"]: r for r in jobs.admission_funnel(spark, path).collect()}
    assert set(got) == set(want)
    for run, (n, branded, eligible, skus) in want.items():
        row = got[run]
        assert (row["cards"], row["branded"], row["eligible"], row["distinct_eligible"]) == \
            (n, branded, eligible, len(skus)), run


def _capped_loop(cards, cap):
    """The capped admission loop over eligible (run, page, position, sku) cards, in plain Python."""
    by_run = {}
    for card in cards:
        by_run.setdefault(card[0], []).append(card)
    admitted = []
    for run, rows in by_run.items():
        rows.sort(key=lambda c: (c[1] is not None, c[1] or 0, c[2] is not None, c[2] or 0,
                                 c[3] is not None, c[3] or ""))
        seen, page, kept, stop, started = set(), None, 0, False, False
        for _, q, pos, sku in rows:
            if not started or page is None or page != q:
                kept, stop = 0, False
            started, page = True, q
            if stop or (sku is not None and sku in seen):
                continue
            kept += 1
            seen.add(sku)
            if kept > cap:
                stop = True
                continue
            admitted.append((run, sku, q, pos))
    return admitted


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("cap", [0, 1, 3])
def test_sku_cap_matches_loop_on_crowded_pages(spark, seed, cap):
    import random

    # Made-up cards: crowded pages, SKUs repeated within and across pages,
    # cards without a SKU or page number, and exact duplicate cards.
    rnd = random.Random(seed)
    cards = []
    for run in (1, 2, 3):
        for _ in range(rnd.randint(20, 120)):
            cards.append((run, rnd.choice([None, 0, 1, 2, 3, 4]),
                          rnd.choice([None] + list(range(40))),
                          rnd.choice([None, None] + [f"s{i}" for i in range(25)])))
    cards += cards[:15]
    eligible = spark.createDataFrame(cards, "run_id bigint, query_idx int, card_pos int, sku string")
    got = A.sku_cap(eligible, cap).select("run_id", "sku", "query_idx", "card_pos").collect()
    assert_same_rows(got, _capped_loop(cards, cap), f"cap {cap} seed {seed}")
