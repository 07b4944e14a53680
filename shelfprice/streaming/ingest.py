"""Streaming jobs over captured pages that land as Parquet files.

Pages are read with ``readStream`` and a fixed schema, progress is kept in a
checkpoint, and every micro-batch is handled in ``foreachBatch`` by the same
code as the daily batch run:

* ``incremental_ingest`` parses, admits and stores each batch's runs
  (``process_pages``), then folds the stored batch into the mart state
  (``MartState``): merged latest and comparable tables and the trend days the
  batch touched, so a batch never rescans the whole history.
  A run may arrive in several batches: each one admits the run anew with all
  of its pages so far and replaces its stored rows as a whole.  A batch counts
  only once the ledger lists its runs, and a replayed batch or a restart after
  a crash gives the same rows again.  Runs that land late are simply processed
  when they arrive: the merges rank by time, whatever the order of arrival,
  and a late day's trend rows are recomputed when it arrives.
* ``capture_health`` keeps running page counts per retailer and day with
  Spark's own streaming state: repeated deliveries are removed by
  ``dropDuplicates`` on the page fingerprint, and the counts are a streaming
  aggregation whose complete result is rewritten after every batch.

``trigger(availableNow=True)`` processes everything landed so far and stops;
running the same call again later picks up only new files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefn import utc_date
from ..operators.admission import DEFAULT_CAP
from ..operators.html_cards import page_rows, parse_pages
from ..operators.observations import failure_status
from ..plans.daily import process_pages, refresh_marts
from ..schema import CAPTURED_PAGES_SCHEMA

HEALTH_KEYS = ["retailer", "date"]
# A repeated delivery of a page has the same values in these columns.
FINGERPRINT = ["run_id", "query_idx", "http_status", "error_type", "body_hash"]


def page_stream(spark: SparkSession, landing_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured pages landed under ``landing_dir``, as a stream with the declared schema."""
    reader = spark.readStream.schema(CAPTURED_PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def incremental_ingest(spark: SparkSession, landing_dir: str, retailers: DataFrame,
                       brands: DataFrame, history_path: str, marts_path: str,
                       checkpoint_path: str, cap: int | None = DEFAULT_CAP,
                       marts: Sequence[str] = ("latest", "sugar_tax_spread", "trend"),
                       max_files_per_trigger: int | None = None) -> None:
    """Process every page file landed so far, exactly once per run, and stop."""
    def on_batch(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        process_pages(session, batch, retailers, brands, history_path, cap)
        refresh_marts(session, history_path, marts_path, marts)

    query = (page_stream(spark, landing_dir, max_files_per_trigger)
             .writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def page_health(pages: DataFrame) -> DataFrame:
    """Per-page health flags of a (batch or streaming) page table, one row per delivery."""
    rows = page_rows(parse_pages(pages))
    failed = failure_status(F.col("http_status"), F.col("error_type"), F.col("has_body"))
    failed = F.coalesce(failed, F.when(F.col("parse_error").isNotNull(), F.lit("parse")))
    return rows.select(
        *FINGERPRINT, "retailer", utc_date(F.col("scraped_at")).alias("date"),
        failed.isNotNull().alias("failed"),
        ((F.col("http_status") == 200) & F.col("has_body") & (F.col("n_cards") == 0)
         & F.col("parse_error").isNull()).alias("empty"))


def health_counts(health: DataFrame) -> DataFrame:
    return health.groupBy(*HEALTH_KEYS).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("failed")).alias("failed"),
        F.count_if(F.col("empty")).alias("empty"))


def with_fail_share(counts: DataFrame) -> DataFrame:
    return counts.select(*HEALTH_KEYS, "pages", "failed", "empty",
                         (F.col("failed") / F.col("pages")).alias("fail_share"))


def capture_health(spark: SparkSession, landing_dir: str, checkpoint_path: str,
                   out_path: str, max_files_per_trigger: int | None = None) -> None:
    """Update the running page counts per retailer and day with every page file landed so far.

    The counts table at ``out_path`` is rewritten whole after every batch.
    It has one row per retailer and day, so it stays small however many
    pages arrive.
    """
    health = page_health(page_stream(spark, landing_dir, max_files_per_trigger))
    counts = health_counts(health.dropDuplicates(FINGERPRINT))

    def on_batch(batch: DataFrame, epoch: int) -> None:
        with_fail_share(batch).write.mode("overwrite").parquet(out_path)

    query = (counts.writeStream.outputMode("complete").foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_health(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path)
