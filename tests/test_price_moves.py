"""Price movements, exact means and unreadable pages, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt

from shelfprice.operators import marts as M
from shelfprice.operators import observations as O
from shelfprice.operators import pages as P
from shelfprice.operators import price_moves as PM
from shelfprice.schema import CAPTURED_PAGES_SCHEMA, RETAILERS_SCHEMA
from shelfprice.sources import history as H

FIRST = dt.datetime(2026, 3, 1, 8, 0, tzinfo=dt.timezone.utc)


def history(spark, *rows):
    """Rows of (retailer, product, day number, price, class, promotion); the price is also that of a litre."""
    made = [(r, p, FIRST + dt.timedelta(days=day), price, price, cls, promo, "OK", "2 L", "PET", 1, False, 1)
            for r, p, day, price, cls, promo in rows]
    return H.typed_history(spark.createDataFrame(
        made, "retailer string, product_id string, scraped_at timestamp, base_price double, unit_price double,"
              "sugar_class string, clubcard_price_text string, status string, pack string, container string,"
              "pack_count int, is_flavoured boolean, run_id bigint"))


def day(number):
    return (FIRST + dt.timedelta(days=number)).date()


def test_spread_comes_from_unrounded_means(spark):
    rows = history(spark, ("r", "a", 0, 1.004, "full", None), ("r", "b", 0, 1.004, "full", None),
                   ("r", "c", 0, 1.014, "full", None), ("r", "z", 0, 1.0, "zero", None))
    got = M.sugar_tax_spread(rows).first()
    assert (got["full_per_litre"], got["zero_per_litre"], got["spread_per_litre"], got["spread_pct"]) == (1.01, 1.0, 0.01, 0.7)


def test_spread_history_keeps_old_prices_until_they_change(spark):
    rows = history(spark, ("r", "f", 0, 2.0, "full", None), ("r", "z", 1, 1.0, "zero", None), ("r", "g", 3, 4.0, "full", None),
                   ("r", "f", 5, 3.0, "zero", None), ("r", "f", 5, 3.0, "zero", None))
    got = {r["date"]: (r["full_per_litre"], r["zero_per_litre"]) for r in PM.spread_history(rows).collect()}
    assert got == {day(1): (2.0, 1.0), day(3): (3.0, 1.0), day(5): (4.0, 2.0)}


def test_follower_moves_within_a_week_count_once(spark):
    prices = {"lead": [(0, 2.0), (10, 3.0), (12, 4.0), (30, 1.0)], "near": [(0, 2.0), (17, 3.0), (18, 4.0)],
              "far": [(9, 2.0), (10, 3.0), (38, 1.0)], "new": [(40, 9.0)]}
    rows = history(spark, *[(r, "p", d, price, "full", None) for r, moves in prices.items() for d, price in moves])
    got = {(r["leader"], r["follower"]): (r["moves"], r["followed"]) for r in PM.price_followers(rows).collect()}
    assert got == {("lead", "near"): (3, 2), ("lead", "far"): (3, 0), ("lead", "new"): (3, 0),
                   ("near", "lead"): (2, 0), ("near", "far"): (2, 0), ("near", "new"): (2, 0),
                   ("far", "lead"): (2, 1), ("far", "near"): (2, 1), ("far", "new"): (2, 0)}


def test_promotion_looks_back_over_calendar_days(spark):
    rows = history(spark, ("r", "p", 0, 1.0, "full", "old deal"), ("r", "p", 5, 2.0, "full", ""), ("r", "p", 35, 3.0, "full", "deal"),
                   ("r", "p", 36, 3.0, "full", "other deal"), ("r", "p", 70, 5.0, "full", None), ("r", "p", 140, 5.0, "full", "deal"))
    got = [tuple(r)[2:] for r in PM.promotion_price_check(rows).orderBy("start_day").collect()]
    assert got == [(day(35), 3.0, 2.0, True, 50.0), (day(140), 5.0, None, None, None)]


def test_page_that_cannot_be_parsed_is_a_failure(spark):
    pages = spark.createDataFrame(
        [(k, "r", 1, k, "cola", "u", FIRST, 200, None, html) for k, html in enumerate(["<p><![foo bar]></p>", "<p>fine"])],
        CAPTURED_PAGES_SCHEMA)
    failed = O.page_failures(P.checked_pages(pages), spark.createDataFrame([], RETAILERS_SCHEMA)).collect()
    assert [(r["page_id"], r["status"]) for r in failed] == [(0, "PARSE_ERROR:AssertionError")]
