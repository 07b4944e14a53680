"""The run store and the marts over it: reruns, late rows, retries and undated rows, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from shelfprice.operators.html_cards import parse_cards
from shelfprice.sources import history as H

DAY = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)


def observations(spark, *rows):
    """Rows of (run, product, time) with a fixed price."""
    made = [(run, product, at, "r1", "full", "Original", "2 L", "PET", 2.0, 1.0, "OK", 1, 2.0, False)
            for run, product, at in rows]
    return H.typed_history(spark.createDataFrame(
        made, "run_id bigint, product_id string, scraped_at timestamp, retailer string, sugar_class string,"
              "variant string, pack string, container string, base_price double, unit_price double,"
              "status string, pack_count int, total_litres double, is_flavoured boolean"))


def stored(spark, path):
    return sorted((r["run_id"], r["product_id"]) for r in H.read_history(spark, path).collect())


def test_partly_failed_day_run_again_adds_the_missing_run(spark, tmp_path):
    path = str(tmp_path / "history")
    assert H.store_runs(spark, observations(spark, (1, "a", DAY)), path) == 1
    assert H.store_runs(spark, observations(spark, (1, "a", DAY), (2, "b", DAY)), path) == 1
    assert stored(spark, path) == [(1, "a"), (2, "b")]


def test_rows_that_reach_a_stored_run_late_are_set_aside(spark, tmp_path):
    path = str(tmp_path / "history")
    H.store_runs(spark, observations(spark, (1, "a", DAY)), path)
    assert H.store_runs(spark, observations(spark, (1, "a", DAY), (1, "late", DAY)), path) == 0
    assert stored(spark, path) == [(1, "a")]
    late = spark.read.parquet(H.late_path(path)).collect()
    assert [(r["run_id"], r["product_id"]) for r in late] == [(1, "late")]


def test_retry_with_one_more_run_after_a_crash_before_the_ledger(spark, tmp_path):
    path = str(tmp_path / "history")
    first = observations(spark, (1, "a", DAY))
    H.write_history(first, path, H.batch_label(first))  # the write that no ledger entry follows
    assert stored(spark, path) == []
    H.store_runs(spark, observations(spark, (1, "a", DAY), (2, "b", DAY)), path)
    assert stored(spark, path) == [(1, "a"), (2, "b")]


def test_store_without_rows_reads_as_empty_table(spark, tmp_path):
    path = str(tmp_path / "history")
    H.append_history(observations(spark, (1, "a", DAY)).limit(0), path, "seed")
    assert H.read_history(spark, path).count() == 0


def test_text_node_with_a_bare_less_than_sign_stays_whole():
    page = ('<div data-testid="ProductCardWrapper-1"><p aria-hidden="true"> Fizz < 2 L can <b> new </b></p></div>')
    assert parse_cards(page)[0][2] == "Fizz < 2 L cannew"


def test_replacement_without_its_ledger_entry_does_not_count(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "history")
    runs = spark.createDataFrame([(1,)], "run_id bigint")
    H.replace_runs(spark, observations(spark, (1, "a", DAY)), runs, path)
    second = observations(spark, (1, "b", DAY))
    with monkeypatch.context() as crash:
        crash.setattr(H, "_list_runs", lambda *args: None)
        H.replace_runs(spark, second, runs, path)
    assert stored(spark, path) == [(1, "a")]
    H.replace_runs(spark, second, runs, path)
    assert stored(spark, path) == [(1, "b")]
