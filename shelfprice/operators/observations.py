"""Observation rows: admitted cards, enriched and stamped with retailer data.

Also the failure rows that a run produces for pages it could not fetch or
read, and the bag union of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import search_url
from ..functions.names import nullif_empty
from .cards import enrich
from .common import one_row_join

# Observation columns (with run_id first) in the order the run rows use.
RUN_ROW_COLUMNS = [
    "run_id", "product_id", "scraped_at", "retailer", "market", "currency", "brand", "variant",
    "sugar_class", "pack", "container", "title", "base_price", "unit_price", "unit_price_basis",
    "clubcard_price_text", "deposit", "sugar_g_per_serving", "source_url", "status",
    "pack_count", "total_litres", "is_flavoured"]

# Fields of a cleaned card that an observation needs.
CARD_PAYLOAD = ["retailer", "scraped_at", "page_url", "brand", "name", "pack", "base_price",
                "promo", "url"]

# Columns of a failure row as reported per page.
FAILURE_COLUMNS = [
    "page_id", "run_id", "scraped_at", "retailer", "market", "currency", "product_id", "brand",
    "variant", "sugar_class", "pack", "container", "title", "base_price", "unit_price",
    "source_url", "status", "pack_count", "total_litres", "is_flavoured"]

UNIT_BASIS = "litre"
UNKNOWN = "Unknown"
FAILURE_LABEL = "-"


def attach_retailer(rows: DataFrame, retailers: DataFrame) -> DataFrame:
    """Left join market and currency from the retailer table (exact code match)."""
    dims = retailers.select("retailer", "market", "currency").dropDuplicates(["retailer"])
    return rows.join(dims, "retailer", "left")


def search_urls(retailers: DataFrame, terms: DataFrame) -> DataFrame:
    """The filled search URL of every retailer for every search term.

    The search terms are a short, fixed catalogue list,
    so they travel to every retailer row as one array and are expanded there;
    no shuffle and no join of two large inputs is involved.
    """
    term_list = terms.select("query_idx", "query").agg(
        F.collect_list(F.struct("query_idx", "query")).alias("_terms"))
    per_retailer = one_row_join(retailers.select("retailer", "rsid", "search_url"), term_list)
    pairs = per_retailer.select("retailer", "rsid", "search_url",
                                F.explode("_terms").alias("_t"))
    return pairs.select("retailer", F.col("_t.query_idx").alias("query_idx"),
                        search_url(F.col("search_url"), F.col("rsid"), F.col("_t.query")).alias("url"))


def observations(admitted: DataFrame, retailers: DataFrame,
                 keep: tuple[str, ...] = ("query_idx", "card_pos")) -> DataFrame:
    """One observation per admitted card (run_id, sku plus ``CARD_PAYLOAD`` columns).

    The ``keep`` columns of the admitted card stay when present: by default
    those that give the run's admission order.
    """
    enriched = enrich(admitted)
    order = [c for c in keep if c in admitted.columns]
    rows = enriched.select(*order,
        "run_id",
        F.col("sku").alias("product_id"),
        "scraped_at", "retailer",
        F.coalesce(nullif_empty(F.col("brand")), F.lit(UNKNOWN)).alias("brand"),
        "variant", "sugar_class",
        F.coalesce(nullif_empty(F.col("pack")), F.lit(UNKNOWN)).alias("pack"),
        "container",
        F.col("name").alias("title"),
        "base_price", "unit_price",
        F.lit(UNIT_BASIS).alias("unit_price_basis"),
        F.col("promo").alias("clubcard_price_text"),
        F.lit(None).cast("double").alias("deposit"),
        F.lit(None).cast("double").alias("sugar_g_per_serving"),
        F.coalesce(nullif_empty(F.col("url")), F.col("page_url")).alias("source_url"),
        F.lit("OK").alias("status"),
        "pack_count", "total_litres", "is_flavoured")
    return attach_retailer(rows, retailers).select(*order, *RUN_ROW_COLUMNS)


# Exception name used when a failed fetch recorded none.
UNKNOWN_ERROR = "Unknown"


def failure_status(http_status, error_type, has_body):
    """Status text of a failed page, NULL for a page that was fetched with a body."""
    return (F.when(http_status.isNull(),
                   F.concat(F.lit("PARSE_ERROR:"), F.coalesce(error_type, F.lit(UNKNOWN_ERROR))))
            .when(http_status != 200, F.concat(F.lit("HTTP_"), http_status.cast("string")))
            .when(~has_body, F.lit("PARSE_ERROR:EmptyBody")))


def page_failures(pages: DataFrame, retailers: DataFrame) -> DataFrame:
    """One failure observation per page that could not be fetched or read.

    ``pages`` is a page-level table with a ``has_body`` flag; it may carry a
    ``parse_error`` column (exception name of a body that failed to parse);
    such pages fail as ``PARSE_ERROR:<name>``.  Repeated deliveries should be
    removed first.
    """
    status = failure_status(F.col("http_status"), F.col("error_type"), F.col("has_body"))
    if "parse_error" in pages.columns:
        status = F.coalesce(status, F.when(F.col("parse_error").isNotNull(),
                                           F.concat(F.lit("PARSE_ERROR:"), F.col("parse_error"))))
    failed = pages.withColumn("status", status).filter(F.col("status").isNotNull())
    label = F.lit(FAILURE_LABEL)
    rows = failed.select(
        "page_id", "run_id", "scraped_at", "retailer",
        F.concat(F.lit("query:"), F.col("query")).alias("product_id"),
        label.alias("brand"), label.alias("variant"), label.alias("sugar_class"),
        label.alias("pack"), label.alias("container"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("double").alias("base_price"),
        F.lit(None).cast("double").alias("unit_price"),
        F.lit(UNIT_BASIS).alias("unit_price_basis"),
        F.lit(None).cast("string").alias("clubcard_price_text"),
        F.lit(None).cast("double").alias("deposit"),
        F.lit(None).cast("double").alias("sugar_g_per_serving"),
        F.col("page_url").alias("source_url"),
        "status",
        F.lit(1).alias("pack_count"),
        F.lit(None).cast("double").alias("total_litres"),
        F.lit(False).alias("is_flavoured"))
    return attach_retailer(rows, retailers)
