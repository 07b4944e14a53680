"""No task or worker holds more than a bounded part of its input."""

import pandas as pd
from pyspark.sql import functions as F

from shelfprice.operators import html_cards
from shelfprice.schema import CAPTURED_PAGES_SCHEMA
from shelfprice.session import BATCH_ROWS
from shelfprice.sources import history


def test_cards_leave_the_worker_in_short_frames():
    # Made-up pages with one card each.
    page = dict.fromkeys(html_cards.PAGE_COLUMNS) | {"http_status": 200, "html": '<div data-testid="ProductCardWrapper-1"></div>'}
    frames = list(html_cards._parse_batches(iter([pd.DataFrame([page | {"page_id": k} for k in range(120)])])))
    assert max(map(len, frames)) <= 2 * html_cards.PAGES_AT_ONCE
    assert [k for f in frames for k in f["page_id"]] == [k for k in range(120) for _ in range(2)]


def test_page_bodies_reach_the_worker_in_short_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, 10_000)
    try:
        html_cards.parse_pages(spark.createDataFrame([], CAPTURED_PAGES_SCHEMA))
        assert int(spark.conf.get(name)) <= BATCH_ROWS
    finally:
        spark.conf.set(name, before)


def test_history_of_one_batch_is_read_by_many_tasks(spark, tmp_path):
    rows = spark.range(50).select(F.lit("2026-01-05T08:00:00Z").alias("scraped_at"), F.col("id").alias("run_id"),
                                  F.lit("p").alias("product_id"), F.lit("OK").alias("status"))
    history.append_history(rows, f"{tmp_path}/history", "seed")
    stored = history.read_history(spark, f"{tmp_path}/history")
    assert stored.count() == 50
    assert "SortMergeJoin [batch_id" not in stored._jdf.queryExecution().executedPlan().toString()


def test_a_large_day_is_written_by_several_tasks(spark):
    rows = spark.range(500_000).select(F.lit("2026-01-05T08:00:00Z").alias("scraped_at"), F.col("id").alias("run_id"),
                                       F.lit("p").alias("product_id"), F.lit("OK").alias("status"))
    tasks = history.clustered_for_write(history.typed_history(rows)).groupBy(F.spark_partition_id()).count()
    assert tasks.count() > 1
