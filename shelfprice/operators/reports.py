"""Report tables of the dashboard, computed from the marts.

Each report is a small aggregate or an ordered listing.  Orders are total
(ties broken on the remaining key columns) and positions are assigned with
``number_rows``, which never gathers the rows into one task.  One-row
figures are single aggregations; where two of them meet, the join is on a
constant key against a one-row side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import format_label, series_label
from ..functions.numeric import round_ratio_half_away
from ..functions.timefn import utc_date
from .common import number_rows, one_row_join
from .marts import ok_rows

# Spread above this many percent counts as a positive (premium) spread.
POSITIVE_SPREAD_PCT = 0.05
# Sugar classes shown on the price ladder.
LADDER_CLASSES = ["full", "zero"]


def latest_report_order():
    return [F.col("sugar_class").asc_nulls_first(), F.col("unit_price").asc_nulls_last(),
            F.col("retailer").asc_nulls_first(), F.col("product_id").asc_nulls_first()]


def latest_order(latest: DataFrame) -> DataFrame:
    """Latest prices numbered by sugar class, then unit price (NULL last), then key."""
    return number_rows(latest, latest_report_order()).select(
        "retailer", "product_id", "pos", "sugar_class", "unit_price")


def spread_order(spread: DataFrame) -> DataFrame:
    order = [F.col("pack_count").asc_nulls_first(), F.col("pack").asc_nulls_first(),
             F.col("container").asc_nulls_first()]
    return number_rows(spread, order, one_task=True).select("pack", "container", "pack_count", "pos")


def trend_order(trend: DataFrame) -> DataFrame:
    order = [F.col(c).asc_nulls_first() for c in ("date", "variant", "pack", "pack_count")]
    return number_rows(trend, order).select("date", "variant", "pack", "pack_count", "pos")


def spread_ranking(spread: DataFrame) -> DataFrame:
    order = [F.col("spread_pct").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ("pack_count", "pack", "container")]
    ranked = number_rows(spread, order, name="rank", one_task=True)
    return ranked.select("pack", "container", "pack_count", "rank",
                         format_label(F.col("pack"), F.col("container"), F.col("pack_count"))
                         .alias("format_label"), "spread_pct")


def spread_magnitude(spread: DataFrame) -> DataFrame:
    """Positive flag and share of the widest spread (divisor at least 1)."""
    widest = spread.agg(F.greatest(F.max(F.abs("spread_pct")), F.lit(1.0)).alias("_widest"))
    return one_row_join(spread, widest).select(
        "pack", "container", "pack_count",
        (F.col("spread_pct") > POSITIVE_SPREAD_PCT).alias("positive"),
        (F.abs("spread_pct") / F.col("_widest")).alias("share"))


def spread_kpis(latest: DataFrame, spread: DataFrame) -> DataFrame:
    """Products tracked, mean positive spread, widest spread and formats compared, in one pass."""
    tenths = F.round(F.col("spread_pct") * 10).cast("bigint")
    rows = latest.select(F.lit(True).alias("_latest"), F.lit(None).cast("double").alias("spread_pct")) \
        .unionByName(spread.select(F.lit(False).alias("_latest"), "spread_pct"))
    positive = F.when(F.col("spread_pct") > 0, tenths)
    agg = rows.agg(
        F.count_if(F.col("_latest")).alias("sku_count"),
        F.sum(positive).alias("_pos_sum"), F.count(positive).alias("_pos_n"),
        F.max(F.when(~F.col("_latest"), F.col("spread_pct"))).alias("max_spread"),
        F.count_if(~F.col("_latest")).alias("format_count"))
    avg_tenths = round_ratio_half_away(F.col("_pos_sum"), F.col("_pos_n"))
    return agg.select("sku_count", (avg_tenths.cast("double") / 10).alias("avg_positive_spread"),
                      "max_spread", "format_count")


def promo_count(latest: DataFrame) -> DataFrame:
    return latest.agg(F.count_if(F.length("clubcard_price_text") > 0).alias("promotions"))


def freshness(latest: DataFrame) -> DataFrame:
    return latest.agg(F.count(F.lit(1)).alias("sku_count"),
                      F.max("scraped_at").alias("last_observed")) \
        .withColumn("last_date", utc_date(F.col("last_observed")))


def trend_coverage(trend: DataFrame) -> DataFrame:
    return trend.agg(F.count_distinct("date").alias("days")) \
        .withColumn("ready", F.col("days") >= 2)


def ladder_rows(latest: DataFrame) -> DataFrame:
    """The latest prices on the ladder: unflavoured, full or zero sugar, with a price per litre."""
    return latest.filter((F.col("is_flavoured").isNull() | ~F.col("is_flavoured")) &
                         F.col("unit_price").isNotNull() &
                         F.col("sugar_class").isin(*LADDER_CLASSES))


def price_ladder(latest: DataFrame) -> DataFrame:
    """Unflavoured full and zero latest prices per litre, largest packs first."""
    rows = ladder_rows(latest)
    order = [F.coalesce(F.col("total_litres"), F.lit(0.0)).desc()] + latest_report_order()
    label = series_label(F.col("variant"), F.col("pack"), F.col("pack_count"))
    return number_rows(rows, order).select(
        "retailer", "product_id", "pos", label.alias("label"), "sugar_class", "total_litres",
        "unit_price")


def price_extents(trend: DataFrame, ladder: DataFrame) -> DataFrame:
    bounds = trend.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                       F.min("base_price").alias("min_base_price"),
                       F.max("base_price").alias("max_base_price"))
    top = ladder.agg(F.max("unit_price").alias("max_unit_price"))
    return one_row_join(bounds, top)


def trend_series(trend: DataFrame) -> DataFrame:
    """One date-ordered list of (date, base_price) points per series label."""
    labelled = trend.withColumn(
        "series_label", series_label(F.col("variant"), F.col("pack"), F.col("pack_count")))
    return labelled.groupBy("series_label").agg(
        F.sort_array(F.collect_list(F.struct("date", "base_price"))).alias("points"))


def report_labels(history: DataFrame) -> DataFrame:
    """Format and series labels for every (variant, pack, pack_count, container) of OK rows."""
    keys = ["variant", "pack", "pack_count", "container"]
    return ok_rows(history).select(*keys).distinct().select(
        *keys,
        format_label(F.col("pack"), F.col("container"), F.col("pack_count")).alias("format_label"),
        series_label(F.col("variant"), F.col("pack"), F.col("pack_count")).alias("series_label"))

