"""Marts and report tables over a hand-worked history, storage round trips and sketches."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import os

import duckdb
import pytest

from shelfprice import jobs
from shelfprice.operators import marts as M
from shelfprice.operators import reports as R
from shelfprice.schema import PRICE_HISTORY_SCHEMA
from shelfprice.sources import history as H
from shelfprice.sources import tables as TB

from .conftest import tables_dir

# product, date, class, variant, pack, litres, base price, unit price
CASES = [
    ("a", "2026-06-01", "full", "Original", "2 L", 2.0, 4.00, 2.00),
    ("a", "2026-06-02", "full", "Original", "2 L", 2.0, 4.20, 2.10),
    ("b", "2026-06-02", "zero", "Zero Sugar", "2 L", 2.0, 4.20, 2.10),
    ("c", "2026-06-01", "full", "Original", "500 ml", 0.5, 2.40, 4.80),
    ("c", "2026-06-02", "full", "Original", "500 ml", 0.5, 0.00, None),
    ("d", "2026-06-02", "zero", "Zero Sugar", "500 ml", 0.5, 2.00, 4.00),
    ("e", "2026-06-02", "zero", "Cherry", "500 ml", 0.5, 3.00, 6.00),
    ("f", "2026-06-01", "diet", "Diet Coke", "500 ml", 0.5, 1.90, 3.80),
    ("g", "2026-06-02", "full", "Original", "1 L", 1.0, 3.00, 3.00),
]


@pytest.fixture(scope="module")
def history(spark):
    rows = []
    for pid, day, cls, variant, pack, litres, base, unit in CASES:
        rows.append((f"{day}T08:00:00+00:00", "shop", "IE", "EUR", pid, "Fizz", variant, cls, pack,
                     "PET", f"Fizz {pid}", base, unit, "litre", "2 for €6" if pid == "b" else None,
                     None, None, "/p", "OK", 1, litres, pid == "e", None))
    return H.typed_history(spark.createDataFrame(rows, PRICE_HISTORY_SCHEMA))


def test_latest_in_report_order(history):
    order = R.latest_order(M.latest_prices(history)).orderBy("pos").collect()
    assert [r["product_id"] for r in order] == ["f", "a", "g", "c", "b", "d", "e"]
    c = [r for r in order if r["product_id"] == "c"][0]
    assert c["unit_price"] is None


def test_spread_uses_older_comparable_row(history):
    spread = {r["pack"]: tuple(r) for r in M.sugar_tax_spread(history).collect()}
    assert spread == {"2 L": ("2 L", "PET", 1, 2.10, 2.10, 0.00, 0.0),
                      "500 ml": ("500 ml", "PET", 1, 4.80, 4.00, 0.80, 20.0)}


def test_trend_kpis_ladder_and_freshness(history):
    trend = M.price_trend(history)
    assert trend.count() == 8
    assert trend.select("variant", "pack", "pack_count").distinct().count() == 6
    latest, spread = M.latest_prices(history), M.sugar_tax_spread(history)
    kpis = R.spread_kpis(latest, spread).first()
    assert tuple(kpis) == (7, 20.0, 20.0, 2)
    assert R.promo_count(latest).first()[0] == 1
    ladder = R.price_ladder(latest).orderBy("pos").collect()
    assert [r["product_id"] for r in ladder] == ["a", "b", "g", "d"]
    fresh = R.freshness(latest).first()
    assert fresh["last_date"] == dt.date(2026, 6, 2)
    extents = R.price_extents(trend, R.price_ladder(latest)).first()
    assert (extents["min_base_price"], extents["max_base_price"]) == (0.0, 4.2)
    assert R.trend_coverage(trend).first()["ready"] is True


def test_empty_history_reports(spark):
    empty = H.typed_history(spark.createDataFrame([], PRICE_HISTORY_SCHEMA))
    latest, spread = M.latest_prices(empty), M.sugar_tax_spread(empty)
    assert tuple(R.spread_kpis(latest, spread).first()) == (0, None, None, 0)
    assert tuple(R.freshness(latest).first()) == (0, None, None)
    assert tuple(R.trend_coverage(M.price_trend(empty)).first()) == (0, False)


def _files(folder):
    return [os.path.join(folder, f) for f in os.listdir(folder)]


def _first_line(folder):
    for path in sorted(_files(folder)):
        if path.endswith(".json") and os.path.getsize(path):
            return open(path).readline()
    return ""


def test_history_union_counts(spark):
    folder = tables_dir("sf0.001")
    union = jobs.history_union(spark, folder)
    counts = {r["source"]: r["count"] for r in union.groupBy("source").count().collect()}
    assert counts["history"] == TB.price_history(spark, folder).count()
    assert counts["incoming"] == jobs.observations(spark, folder).count()


def test_approx_sku_reach_within_five_percent(spark):
    folder = tables_dir("sf0.1")
    got = {(r["retailer"], r["month"]): r["skus"] for r in jobs.approx_sku_reach(spark, folder).collect()}
    exact = duckdb.sql(
        f"SELECT retailer, CAST(date_trunc('month', CAST(timezone('UTC', CAST(scraped_at AS TIMESTAMPTZ)) AS DATE)) AS DATE), "
        f"count(DISTINCT product_id) FROM read_parquet('{folder}/price_history.parquet') "
        f"WHERE status = 'OK' GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for retailer, month, n in exact:
        assert abs(got[(retailer, month)] - n) <= max(1, 0.05 * n)


def test_unit_price_quantiles_within_rank_tolerance(spark):
    folder = tables_dir("sf0.01")
    got = jobs.unit_price_quantiles(spark, folder).collect()
    values = duckdb.sql(
        f"SELECT pack, container, pack_count, sugar_class, list(unit_price ORDER BY unit_price) "
        f"FROM read_parquet('{folder}/price_history.parquet') "
        f"WHERE status = 'OK' AND is_flavoured = false AND unit_price IS NOT NULL GROUP BY ALL").fetchall()
    by_key = {tuple(v[:4]): v[4] for v in values}
    assert len(got) == len(by_key)
    for r in got:
        prices = by_key[(r["pack"], r["container"], r["pack_count"], r["sugar_class"])]
        n = len(prices)
        assert r["n"] == n
        slack = math.ceil(0.01 * n)
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            rank = math.ceil(q * n)
            window = prices[max(0, rank - 1 - slack):rank + slack]
            assert value in window


def _formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_plans_push_filters_and_prune_columns(spark):
    folder = tables_dir("sf0.01")
    plan = _formatted_plan(jobs.sugar_tax_spread(spark, folder))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(is_flavoured), EqualTo(status,OK)" in plan
    assert "WindowGroupLimit" in plan
    read = plan.split("ReadSchema: ")[1].splitlines()[0]
    for unused in ("source_url", "deposit", "market", "brand"):
        assert unused not in read
    cards = _formatted_plan(jobs.enrich_products(spark, folder))
    assert "Python" not in cards and "ArrowEval" not in cards


def test_numbering_paths_agree(spark):
    """The one-task and the distributed numbering give the same positions."""
    from shelfprice.operators.common import number_rows

    folder = tables_dir("sf0.01")
    latest = M.latest_prices(H.typed_history(TB.price_history(spark, folder)))
    order = R.latest_report_order()
    small = number_rows(latest, order, one_task=True)
    spread_out = number_rows(latest.repartition(5), order)
    key = ("retailer", "product_id", "pos")
    assert sorted(small.select(*key).collect()) == sorted(spread_out.select(*key).collect())
    assert spread_out.agg({"pos": "max"}).first()[0] == latest.count()
