"""Run-level work: admitted observations plus failure rows, summaries and listings.

A run is one sweep of the search terms for one retailer.  Its rows are the
observations of the cards it admitted and one failure row per page it could
not fetch or read (a bag union).  Summaries are per-run aggregates that are
right-joined from the runs present in the pages, so a run that produced
nothing still shows 0 and 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .admission import DEFAULT_CAP, eligible_cards, sku_cap
from .observations import CARD_PAYLOAD, RUN_ROW_COLUMNS, observations, page_failures
from .pages import ParsedPages

# Columns of a run's rows as reported per run (observations and failures alike).
RECORD_COLUMNS = [
    "run_id", "product_id", "scraped_at", "retailer", "market", "currency", "brand", "variant",
    "sugar_class", "pack", "container", "title", "base_price", "unit_price",
    "clubcard_price_text", "source_url", "status", "pack_count", "total_litres", "is_flavoured"]


def admitted_observations(cards: DataFrame, brands: DataFrame, retailers: DataFrame,
                          cap: int | None = DEFAULT_CAP) -> DataFrame:
    """Observation rows of admitted cards, with the admitted card's query_idx and card_pos."""
    admitted = sku_cap(eligible_cards(cards, brands), cap, payload=CARD_PAYLOAD)
    return observations(admitted, retailers)


def run_records(parsed: ParsedPages, brands: DataFrame, retailers: DataFrame,
                cap: int | None = DEFAULT_CAP) -> DataFrame:
    """All rows of each run: admitted observations and failure rows.

    Of repeated deliveries of a page only the one with the smallest page id
    counts, for cards and for failures alike.
    """
    obs = admitted_observations(parsed.cards(dedupe=True), brands, retailers, cap)
    fails = page_failures(parsed.kept_pages, retailers)
    fail_rows = fails.select(*RUN_ROW_COLUMNS, F.lit(None).cast("int").alias("query_idx"),
                             F.lit(None).cast("int").alias("card_pos"))
    return obs.select(*RUN_ROW_COLUMNS, "query_idx", "card_pos").unionByName(fail_rows)


def run_summary(records: DataFrame, pages: DataFrame) -> DataFrame:
    """OK rows, all rows and publishability per run present in ``pages``."""
    runs = pages.groupBy("run_id").agg(F.min("retailer").alias("retailer"))
    counts = records.groupBy("run_id").agg(
        F.count_if(F.col("status") == "OK").alias("ok_rows"),
        F.count(F.lit(1)).alias("total_rows"))
    return (runs.join(counts, "run_id", "left")
            .select("retailer", "run_id",
                    F.coalesce("ok_rows", F.lit(0)).cast("bigint").alias("ok_rows"),
                    F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"))
            .withColumn("publishable", F.col("ok_rows") > 0))


def run_listing(records: DataFrame) -> DataFrame:
    """Each run's OK rows numbered by sugar class, then unit price (NULL as 0), then admission order."""
    w = Window.partitionBy("run_id").orderBy(
        "sugar_class", F.coalesce(F.col("unit_price"), F.lit(0.0)), "query_idx", "card_pos")
    return (records.filter(F.col("status") == "OK")
            .withColumn("pos", F.row_number().over(w))
            .select("run_id", "pos", "product_id", "sugar_class", "unit_price"))
