"""What search results show: each brand's share of the shelf, and card fields that go missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import nullif_empty, strip_unicode
from ..functions.numeric import WIDE
from ..functions.timefn import month_start, utc_date

PAGE = ["retailer", "query", "run_id", "query_idx"]
# Observed days that say what is usual for a retailer.
USUAL_DAYS = 7


def share_of_shelf(cards: DataFrame) -> DataFrame:
    """Per retailer, search term, month and brand: its listings, their share, and how near the top it stands.

    A page lists each product once, at its first place.  Ranks are numbered
    within one page; everything above pages is grouped sums.
    """
    brand = F.coalesce(nullif_empty(F.lower(strip_unicode(F.col("brand_text")))), F.lit("unknown"))
    listings = (cards.groupBy(*PAGE, "sku")
                .agg(F.min(F.struct("card_pos", brand.alias("brand"), month_start(utc_date(F.col("scraped_at"))).alias("month")))
                     .alias("first")).select(*PAGE, "sku", "first.*"))
    ranked = listings.withColumn("rank", F.row_number().over(Window.partitionBy(*PAGE).orderBy("card_pos", "sku")))
    per_page = ranked.groupBy(*PAGE, "month", "brand").agg(F.count(F.lit(1)).alias("listings"), F.min("rank").alias("best"))
    totals = per_page.groupBy("retailer", "query", "month", "brand").agg(
        F.sum("listings").alias("listings"), F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("best") == 1).alias("top_pages"), F.avg("best").alias("mean_best_rank"))
    everyone = F.sum("listings").over(Window.partitionBy("retailer", "query", "month"))
    return totals.select("retailer", "query", "month", "brand", "listings", (F.col("listings") / everyone).alias("share"),
                         "pages", "top_pages", "mean_best_rank")


def extraction_drift(cards: DataFrame, usual_days: int = USUAL_DAYS) -> DataFrame:
    """Per retailer, day and card field: how many cards lack it, against the retailer's observed days before.

    ``cards`` are enriched cards.  The alarm goes off when the share of cards
    without the field is more than a tenth above the usual one.
    """
    absent = {"price": F.col("base_price").isNull(), "brand": nullif_empty(F.col("brand_text")).isNull(),
              "size": F.col("total_litres").isNull(), "link": nullif_empty(F.col("href")).isNull()}
    days = (cards.groupBy("retailer", utc_date(F.col("scraped_at")).alias("date"))
            .agg(F.count(F.lit(1)).alias("cards"), *[F.count_if(missing).alias(name) for name, missing in absent.items()]))
    fields = F.inline(F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("missing")) for name in absent]))
    before = Window.partitionBy("retailer", "field").orderBy("date").rowsBetween(-usual_days, -1)
    usual = (days.select("retailer", "date", "cards", fields)
             .withColumns({"_cards": F.sum("cards").over(before), "_missing": F.sum("missing").over(before)}))
    n, missing, usual_n, usual_missing = (F.col(c).cast(WIDE) for c in ("cards", "missing", "_cards", "_missing"))
    return usual.select(
        "retailer", "date", "field", "cards", "missing", (F.col("missing") / F.col("cards")).alias("share"),
        (F.col("_missing") / F.col("_cards")).alias("usual_share"),
        ((missing * usual_n - usual_missing * n) * 10 > n * usual_n).alias("alarm"))
