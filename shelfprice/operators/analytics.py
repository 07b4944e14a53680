"""Further analyses over the history: promotions, reach, quantiles, duplicates, retailers.

All are grouped aggregations with map-side partial aggregation; the
approximate ones use Spark's mergeable sketches (HyperLogLog++ for distinct
counts, the Greenwald-Khanna summary for quantiles), whose state per group is
bounded whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import cents, round_ratio_half_away
from ..functions.timefn import month_start, utc_date
from .marts import COMPARABLE_COLUMNS, FORMAT_KEYS, comparable_rows, newest_per_product, core_products, format_sums, ok_rows

# A multi-buy deal: "N for €X.XX", case ignored; the leftmost one counts.
DEAL_PATTERN = r"(?iU)(?<![0-9])([0-9]*[1-9][0-9]*)\s+for\s+€([0-9]+\.[0-9]{2})"
# Relative standard deviation of the distinct-count sketch (1%).
REACH_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def has_promo(col):
    return F.coalesce(F.length(col) > 0, F.lit(False))


def promotion_frequency(history: DataFrame) -> DataFrame:
    """Share of observed days with promotion text, per product and retailer.

    Rows without a readable time belong to no day; a product with no other
    rows has 0 days and no share.
    """
    days = (ok_rows(history).withColumn("_date", utc_date(F.col("scraped_at")))
            .groupBy("retailer", "product_id", "_date")
            .agg(F.max(has_promo(F.col("clubcard_price_text")).cast("int")).alias("_promo")))
    return (days.groupBy("retailer", "product_id")
            .agg(F.count("_date").alias("days_seen"),
                 F.count_if(F.col("_date").isNotNull() & (F.col("_promo") == 1)).alias("promo_days"))
            .withColumn("share", F.try_divide("promo_days", "days_seen")))


def promotion_depth(latest: DataFrame) -> DataFrame:
    """Deal quantity, price and unit price, and how far the deal cuts the shelf price (percent)."""
    text = F.col("clubcard_price_text")
    qty = F.when(text.rlike(DEAL_PATTERN), F.regexp_extract(text, DEAL_PATTERN, 1)).try_cast("int")
    price = F.when(text.rlike(DEAL_PATTERN), F.regexp_extract(text, DEAL_PATTERN, 2)).try_cast("double")
    deals = latest.withColumn("deal_qty", qty).withColumn("deal_price", price) \
        .filter(F.col("deal_qty") >= 1)
    base_c = cents(F.col("base_price"))
    deal_c = cents(F.col("deal_price"))
    n = F.col("deal_qty")
    # 100 * (base - deal/n) / base in tenths of a percent, exact on cents.
    tenths = round_ratio_half_away((n * base_c - deal_c) * 1000, n * base_c)
    return deals.select(
        "retailer", "product_id", "deal_qty", "deal_price",
        (F.col("deal_price") / n).alias("deal_unit_price"),
        F.when(F.col("base_price").isNotNull() & (F.col("base_price") != 0),
               tenths.cast("double") / 10).alias("depth_pct"))


def approx_sku_reach(history: DataFrame) -> DataFrame:
    """Approximate distinct products per retailer and UTC month."""
    rows = ok_rows(history).withColumn("month", month_start(utc_date(F.col("scraped_at"))))
    return rows.groupBy("retailer", "month").agg(
        F.approx_count_distinct("product_id", rsd=REACH_RSD).alias("skus"))


def unit_price_quantiles(history: DataFrame) -> DataFrame:
    """Row count and approximate median and 90th percentile of price per litre per format and class."""
    rows = core_products(history).filter(F.col("spread_ready"))
    keys = FORMAT_KEYS + ["sugar_class"]
    q = F.percentile_approx("unit_price", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")) \
        .select(*keys, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def duplicate_observations(stored: DataFrame) -> DataFrame:
    """OK rows stored more than once (all columns equal, NULL equal to NULL), with copy counts."""
    rows = stored.filter(F.col("status") == "OK")
    return (rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select("retailer", "product_id", "scraped_at", "run_id", "copies"))


def cross_retailer_comparison(history: DataFrame) -> DataFrame:
    """Mean latest full and zero price per litre for each retailer and format.

    The currency shown is the retailer's when all of its comparable rows
    agree on one (none NULL), else NULL.  The pieces of that check (smallest
    and largest currency, counts) are gathered in the same aggregation as the
    format sums and rolled up per retailer over that small table, so the
    history is read and ranked once.
    """
    comparable = comparable_rows(history, COMPARABLE_COLUMNS + ["currency"])
    keys = ["retailer"] + FORMAT_KEYS
    sums = format_sums(comparable, keys,
                       F.min("currency").alias("_cur_min"), F.max("currency").alias("_cur_max"),
                       F.count("currency").alias("_cur_n"))
    per_retailer = Window.partitionBy("retailer")
    agree = ((F.min("_cur_min").over(per_retailer) == F.max("_cur_max").over(per_retailer)) &
             (F.sum("_cur_n").over(per_retailer) == F.sum("_rows").over(per_retailer)))
    return sums.select("retailer", "pack", "container", "pack_count",
                       F.when(agree, F.min("_cur_min").over(per_retailer)).alias("currency"),
                       F.col("_rows").alias("products"), "full_mean", "zero_mean")


def price_change_events(history: DataFrame) -> DataFrame:
    """Days on which a product's closing shelf price at a retailer changed.

    The closing price of a day is the base price of that day's newest OK row
    (the ``latest_prices`` ranking within the day), so a product observed by
    several runs a day contributes one price per day.  Each closing price is
    compared with the one of the product's previous observed day; a row is
    emitted when they differ (NULL counts as a value).  ``change`` is new minus
    old to the cent, ``change_pct`` is 100 times change over the old price to
    one place, halves away from zero, NULL when the old price is NULL or 0.

    The daily close is a top-1 per (retailer, product, day), cut before the
    shuffle; the comparison is a ``lag`` over one product's days, so a
    product that fills a third of all rows still has one row per day there.
    """
    closes = _daily_close(history).select("retailer", "product_id", "date", "base_price")
    w = Window.partitionBy("retailer", "product_id").orderBy("date")
    paired = closes.select(
        "retailer", "product_id", "date", F.col("base_price").alias("new_price"),
        F.lag("date").over(w).alias("prev_date"), F.lag("base_price").over(w).alias("old_price"))
    changed = paired.filter(F.col("prev_date").isNotNull() &
                            ~F.col("new_price").eqNullSafe(F.col("old_price")))
    old_c, new_c = cents(F.col("old_price")), cents(F.col("new_price"))
    tenths = round_ratio_half_away((new_c - old_c) * 1000, old_c)
    return changed.select(
        "retailer", "product_id", "date", "prev_date", "old_price", "new_price",
        ((new_c - old_c).cast("double") / 100).alias("change"),
        F.when(F.col("old_price") != 0, tenths.cast("double") / 10).alias("change_pct"))


def _daily_close(history: DataFrame) -> DataFrame:
    """The newest OK row of each product at each retailer on each UTC day."""
    return newest_per_product(
        ok_rows(history).withColumn("date", utc_date(F.col("scraped_at"))),
        keys=("retailer", "product_id", "date"), needed=[])


def promotion_calendar(history: DataFrame) -> DataFrame:
    """Stretches of consecutive observed days on which a product carried the same promotion.

    A day's promotion is the promotion text of its closing row (empty text
    counts as none).  Consecutive means consecutive among the days the
    product was observed at that retailer, so a day without observations
    does not break a stretch.  One row per stretch with a promotion: its
    text, first and last day, and the number of observed days in it.

    A ``lag`` marks each day whose promotion differs from the previous
    observed day's, and a running sum of those marks numbers the stretches;
    both run over one product's days, never over its raw rows.
    """
    days = _daily_close(history).select(
        "retailer", "product_id", "date",
        F.when(F.length("clubcard_price_text") > 0, F.col("clubcard_price_text")).alias("promo"))
    w = Window.partitionBy("retailer", "product_id").orderBy("date")
    marked = days.withColumn(
        "_new", (~F.col("promo").eqNullSafe(F.lag("promo").over(w))).cast("int"))
    numbered = marked.withColumn(
        "_stretch", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.filter(F.col("promo").isNotNull())
            .groupBy("retailer", "product_id", "_stretch", "promo")
            .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"),
                 F.count(F.lit(1)).alias("days"))
            .select("retailer", "product_id", F.col("promo").alias("promotion"), "first_day",
                    "last_day", "days"))


def price_index(history: DataFrame) -> DataFrame:
    """A chained like-for-like shelf-price index per retailer and observed day.

    Prices are daily closes (as in ``price_change_events``), in cents.  A
    retailer's observed days are the UTC days on which it has any close; rows
    without a readable day are left out.  The link of a day compares it with
    the retailer's previous observed day over the products with a positive
    close on both: the sum of their new closes over the sum of their old ones
    (a ratio of sums of whole cents, so the same whatever the partitioning).
    ``price_index`` starts at 100 on a retailer's first day and multiplies the
    links in day order; a day without matched products keeps the index
    (``link`` NULL, ``matched`` 0).  ``products`` counts the products closed
    that day.

    Each product's previous observed day comes from one ``lag`` over its own
    days, so it is matched exactly when it was seen on the retailer's previous
    day.  The rows are then summed per (retailer, day, previous day) with
    map-side partial aggregation, which leaves a table of about one row per
    retailer and day; only that small table goes through the per-retailer
    windows, so a retailer holding a third of all rows is no hot task.  The
    retailer's previous day comes from a range window over that small table
    rather than a join back to it, so the history is read once.
    """
    closes = (_daily_close(history).filter(F.col("date").isNotNull())
              .select("retailer", "product_id", "date", cents(F.col("base_price")).alias("_c")))
    w = Window.partitionBy("retailer", "product_id").orderBy("date")
    paired = closes.select("retailer", "date", "_c",
                           F.lag("date").over(w).alias("_pd"), F.lag("_c").over(w).alias("_pc"))
    both = (F.col("_c") > 0) & (F.col("_pc") > 0)
    per_prev = paired.groupBy("retailer", "date", "_pd").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(both, True)).alias("_m"),
        F.sum(F.when(both, F.col("_pc"))).alias("_old"),
        F.sum(F.when(both, F.col("_c"))).alias("_new"))
    # The retailer's previous observed day, read off the small table itself so
    # that the history is scanned once: the latest day strictly before this one.
    before = (Window.partitionBy("retailer").orderBy(F.unix_date(F.col("date")))
              .rangeBetween(Window.unboundedPreceding, -1))
    hit = F.col("_pd") == F.col("prev_date")
    linked = (per_prev.withColumn("prev_date", F.max("date").over(before))
              .groupBy("retailer", "date").agg(
                  F.max("prev_date").alias("prev_date"),
                  F.sum("_n").alias("products"),
                  F.sum(F.when(hit, F.col("_m")).otherwise(0)).alias("matched"),
                  F.sum(F.when(hit, F.col("_old"))).alias("_old"),
                  F.sum(F.when(hit, F.col("_new"))).alias("_new"))
              .select("retailer", "date", "prev_date", "products", "matched",
                      F.when(F.col("matched") > 0,
                             F.col("_new").cast("double") / F.col("_old")).alias("link")))
    day_w = Window.partitionBy("retailer").orderBy("date")
    running = day_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.sum(F.log(F.coalesce(F.col("link"), F.lit(1.0)))).over(running)
    return linked.withColumn("price_index", F.exp(growth) * 100)


def retailer_price_gap(history: DataFrame) -> DataFrame:
    """Each retailer's mean price per litre against the cheapest retailer's, per day, format and currency.

    A product's price on a day is the unit price of its newest comparable row
    that day (OK, unflavoured, priced per litre; filtered before ranking, as
    in ``latest_comparable``).  Per (day, pack, container, pack_count,
    sugar_class, currency, retailer): the products priced and their mean, to the cent.
    ``cheapest_per_litre`` is the lowest retailer mean of that day, format,
    class and currency; ``gap_per_litre`` is the retailer's mean minus it, to the cent, and
    ``gap_pct`` 100 times the gap over the cheapest mean, to one place (NULL
    when that mean is 0).  All figures are exact ratios of whole-cent sums,
    rounded half away from zero.

    The ranking keeps one row per product and day before the shuffle, the
    means are a grouped aggregate with map-side combine, and only the small
    table of retailer means goes through the per-(day, format, class) window.
    """
    usable = core_products(history).filter(F.col("spread_ready")).withColumn(
        "date", utc_date(F.col("scraped_at")))
    closes = newest_per_product(usable, keys=("retailer", "product_id", "date"),
                                needed=["sugar_class", "currency"] + FORMAT_KEYS)
    keys = ["date"] + FORMAT_KEYS + ["sugar_class", "currency"]
    means = (closes.filter(F.col("date").isNotNull())
             .groupBy(*keys, "retailer").agg(
                 F.sum(cents(F.col("unit_price"))).alias("_s"), F.count(F.lit(1)).alias("_n")))
    group = Window.partitionBy(*keys)
    cheapest = F.min_by(F.struct("_s", "_n"), F.col("_s") / F.col("_n")).over(group)
    with_min = means.withColumn("_m", cheapest)
    s_m, n_m = F.col("_m._s"), F.col("_m._n")
    diff = F.col("_s") * n_m - s_m * F.col("_n")
    return with_min.select(
        *keys, "retailer", F.col("_n").alias("products"),
        (round_ratio_half_away(F.col("_s"), F.col("_n")).cast("double") / 100).alias("mean_per_litre"),
        (round_ratio_half_away(s_m, n_m).cast("double") / 100).alias("cheapest_per_litre"),
        (round_ratio_half_away(diff, F.col("_n") * n_m).cast("double") / 100).alias("gap_per_litre"),
        F.when(s_m != 0, round_ratio_half_away(diff * 1000, F.col("_n") * s_m).cast("double") / 10)
        .alias("gap_pct"))
