"""Run listings, the quarantine of unusable pages and the report refresh, on small made-up rows."""

from __future__ import annotations
from shelfprice.operators import pages as P
from shelfprice.operators.runs import run_listing


def test_run_listing_numbers_ok_rows_by_class_price_and_admission(spark):
    records = spark.createDataFrame([
        (1, "late", "zero", 1.0, 2, 1, "OK"), (1, "early", "zero", 1.0, 1, 9, "OK"),
        (1, "unpriced", "zero", None, 3, 1, "OK"), (1, "full", "full", 9.0, 3, 2, "OK"),
        (1, None, None, None, None, None, "HTTP_500"), (2, "other", "zero", 3.0, 1, 1, "OK")],
        "run_id long, product_id string, sugar_class string, unit_price double, query_idx int, card_pos int,"
        "status string")
    got = {(r["run_id"], r["pos"]): r["product_id"] for r in run_listing(records).collect()}
    assert got == {(1, 1): "full", (1, 2): "unpriced", (1, 3): "early", (1, 4): "late", (2, 1): "other"}


def test_quarantine_holds_only_pages_that_cannot_be_processed(spark, tmp_path):
    verdicts = ["ok", "failed", *P.QUARANTINE_VERDICTS]
    pages = spark.createDataFrame(list(enumerate(verdicts)), "page_id long, verdict string")
    path = str(tmp_path / "quarantine")
    P.write_quarantine(pages, path)
    assert sorted(r["verdict"] for r in spark.read.parquet(path).collect()) == sorted(P.QUARANTINE_VERDICTS)
