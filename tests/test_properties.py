"""Results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfprice.operators import admission as A
from shelfprice.operators import analytics as AN
from shelfprice.operators import cards as C
from shelfprice.operators import marts as M
from shelfprice.operators.pages import extract_cards
from shelfprice.sources import history as H
from shelfprice.sources import tables as TB

from .conftest import assert_same_rows, tables_dir


def _shuffled(df, parts, seed):
    return df.repartition(parts).orderBy(F.rand(seed))


@pytest.mark.parametrize("parts,seed", [(1, 1), (7, 2), (23, 3)])
def test_marts_ignore_partitioning(spark, parts, seed):
    folder = tables_dir("odd")
    stored = TB.price_history(spark, folder)
    base = H.typed_history(stored)
    moved = H.typed_history(_shuffled(stored, parts, seed))
    for build in (M.latest_prices, M.sugar_tax_spread, M.price_trend, M.latest_comparable):
        assert_same_rows(build(moved).collect(), build(base).collect(), build.__name__)


@pytest.mark.parametrize("parts,seed", [(1, 4), (13, 5)])
def test_admission_ignores_partitioning(spark, parts, seed):
    folder = tables_dir("odd")
    brands = TB.brands(spark, folder)
    feed = TB.read_table(spark, folder, "card_feed")

    def admitted(df):
        eligible = A.eligible_cards(C.clean_cards(df), brands)
        return A.sku_cap(eligible, 5, payload=["base_price"]).collect()

    assert_same_rows(admitted(_shuffled(feed, parts, seed)), admitted(feed), "cap")


def test_extraction_ignores_page_order(spark):
    folder = tables_dir("sf0.001")
    pages = TB.captured_pages(spark, folder)
    assert_same_rows(extract_cards(_shuffled(pages, 5, 9)).collect(),
                     extract_cards(pages).collect(), "extract")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_one_ranking_gives_products_and_comparable_rows(spark, folder):
    history = H.typed_history(TB.price_history(spark, tables_dir(folder)))
    products = M.products_with_comparable(history)
    assert products.count() == M.latest_prices(history).count()
    flagged = products.filter(F.col("_comparable")).select(*M.COMPARABLE_COLUMNS)
    assert_same_rows(flagged.collect(), M.latest_comparable(history).collect(), "comparable")


@pytest.mark.parametrize("parts,seed", [(1, 6), (11, 7)])
def test_daily_analyses_ignore_partitioning(spark, parts, seed):
    stored = TB.price_history(spark, tables_dir("odd"))
    base = H.typed_history(stored)
    moved = H.typed_history(_shuffled(stored, parts, seed))
    for build in (AN.price_index, AN.retailer_price_gap, AN.price_change_events,
                  AN.cross_retailer_comparison):
        assert_same_rows(build(moved).collect(), build(base).collect(), build.__name__)
