"""How prices move over time: the spread day by day, rivals that follow, promotions, products that vanish.

Every analysis first cuts the history to one row per product, retailer and
day, so what follows is bounded by products and days, however many runs there
were.  Days are UTC dates; rows without a readable time are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import UNIT_PLACES, WIDE, exact_units, round_ratio_half_away
from ..functions.timefn import utc_date
from .common import one_row_join
from .marts import (COMPARABLE_COLUMNS, FORMAT_KEYS, comparable_rows, core_products, format_sums, mean_figures,
                    newest_per_product, ok_rows, spread_from_sums)

PRODUCT = ["retailer", "product_id"]
# A rival's move within so many days after a retailer's own counts as following it.
FOLLOW_DAYS = 7
# Days before a promotion in which its price is compared with the lowest one.
LOOK_BACK_DAYS = 30
# Observed days of a retailer without a product after which the product counts as absent.
ABSENT_DAYS = 7


def _dated(rows: DataFrame) -> DataFrame:
    return rows.withColumn("date", utc_date(F.col("scraped_at"))).filter(F.col("date").isNotNull())


def spread_history(history: DataFrame) -> DataFrame:
    """The sugar-tax spread of every format as it stood at the end of each day with comparable rows.

    A product's price holds from the day it was seen to the next such day.  So
    each day it was seen adds its new price to a format and takes the previous
    one away; summed per format and day and accumulated over the days, these
    changes give the sums that the spread needs.  A format's figures then hold
    until its next change, which fills the days between.  Only changes are
    ever kept per product, never a row for each of its days.
    """
    columns = FORMAT_KEYS + ["sugar_class", "unit_price"]
    closes = newest_per_product(_dated(core_products(history).filter(F.col("spread_ready"))),
                                keys=(*PRODUCT, "date"), needed=columns)
    previous = F.lag(F.struct(*columns)).over(Window.partitionBy(*PRODUCT).orderBy("date"))
    change = F.array(F.struct(F.lit(1).alias("sign"), F.struct(*columns).alias("price")),
                     F.struct(F.lit(-1).alias("sign"), F.col("_previous").alias("price")))
    changes = (closes.withColumn("_previous", previous).select("date", F.inline(change)).filter(F.col("price").isNotNull())
               .select("date", "sign", "price.*"))
    of = {name: F.when(F.col("sugar_class") == name, F.col("sign")) for name in ("full", "zero")}
    per_day = changes.groupBy(*FORMAT_KEYS, "date").agg(*[
        F.coalesce(F.sum(value), F.lit(0)).alias(f"_{name}{suffix}") for name, sign in of.items()
        for suffix, value in (("_n", sign), ("_sum", sign * exact_units(F.col("unit_price"))))])

    by_day = Window.partitionBy(*FORMAT_KEYS).orderBy("date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = per_day.select(
        *FORMAT_KEYS, "date", F.lead("date").over(by_day).alias("_until"),
        *[F.sum(c).over(so_far).alias(c) for c in ("_full_sum", "_full_n", "_zero_sum", "_zero_n")])
    days = per_day.agg(F.array_sort(F.collect_set("date")).alias("_days"))
    held = F.filter("_days", lambda d: (d >= F.col("date")) & (F.col("_until").isNull() | (d < F.col("_until"))))
    filled = one_row_join(states, days).withColumn("_held", held).drop("date").withColumn("date", F.explode("_held"))
    return spread_from_sums(filled, ["date"] + FORMAT_KEYS)


def _moves(history: DataFrame) -> DataFrame:
    """Days on which a product's closing price at a retailer went up (1) or down (-1)."""
    priced = _dated(ok_rows(history).filter(F.col("base_price").isNotNull()))
    closes = newest_per_product(priced, keys=(*PRODUCT, "date"), needed=[])
    before = F.lag("base_price").over(Window.partitionBy(*PRODUCT).orderBy("date"))
    return closes.select(*PRODUCT, "date", F.signum(F.col("base_price") - before).cast("int").alias("way"))


def price_followers(history: DataFrame, days: int = FOLLOW_DAYS) -> DataFrame:
    """Per pair of retailers: the leader's price moves of products that both sell, and how many the follower repeated.

    Each of a follower's moves answers moves in the same direction on the
    ``days`` days before it.  Listing those days, each once, turns the search
    into an equality join, in which a leader's move meets every follower once
    at most.  The moves themselves are counted per product first, so the
    products' retailers are paired and not their moves.
    """
    seen = _moves(history)
    moves = seen.filter(F.col("way") != 0)
    sold = seen.groupBy(*PRODUCT).agg(F.count_if(F.col("way") != 0).alias("moves"))
    pairs = (sold.filter(F.col("moves") > 0).withColumnRenamed("retailer", "leader")
             .join(sold.select(F.col("retailer").alias("follower"), "product_id"), "product_id")
             .filter(F.col("leader") != F.col("follower"))
             .groupBy("leader", "follower").agg(F.sum("moves").alias("moves")))
    answered = moves.select(
        F.col("retailer").alias("follower"), "product_id", "way",
        F.explode(F.sequence(F.date_sub("date", days), F.date_sub("date", 1))).alias("date")).distinct()
    followed = (moves.withColumnRenamed("retailer", "leader").join(answered, ["product_id", "way", "date"])
                .filter(F.col("leader") != F.col("follower"))
                .groupBy("leader", "follower").agg(F.count(F.lit(1)).alias("followed")))
    both = pairs.join(followed, ["leader", "follower"], "left").withColumn("followed", F.coalesce("followed", F.lit(0)))
    return both.select("leader", "follower", "moves", "followed", (F.col("followed") / F.col("moves")).alias("share"))


def promotion_price_check(history: DataFrame, days: int = LOOK_BACK_DAYS) -> DataFrame:
    """For each promotion that starts: its price against the lowest of the ``days`` calendar days before.

    A promotion starts on a day whose closing row has a promotion text while
    that of the product's previous day has none.
    """
    priced = _dated(ok_rows(history).filter(F.col("base_price").isNotNull()))
    day = Window.partitionBy(*PRODUCT, "date")
    closes = newest_per_product(priced.withColumn("_low", F.min("base_price").over(day)), keys=(*PRODUCT, "date"), needed=[])
    product = Window.partitionBy(*PRODUCT)
    promoted = F.coalesce(F.length("clubcard_price_text") > 0, F.lit(False))
    before = product.orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    starts = (closes.withColumn("_promoted", promoted)
              .withColumns({"_earlier": F.lag("_promoted").over(product.orderBy("date")), "low": F.min("_low").over(before)})
              .filter(F.col("_promoted") & ~F.col("_earlier")))
    price, low = F.col("base_price"), F.col("low")
    rise = round_ratio_half_away((exact_units(price) - exact_units(low)) * 1000, exact_units(low))
    return starts.select(
        *PRODUCT, F.col("date").alias("start_day"), price.alias("price"), low.alias(f"low_{days}d"),
        (price > low).alias("raised"), F.when(low != 0, rise.cast("double") / 10).alias("rise_pct"))


def absent_products(history: DataFrame, missed: int = ABSENT_DAYS) -> DataFrame:
    """Products not seen on at least the last ``missed`` observed days of their retailer.

    A retailer's observed days are numbered from the newest, so the days a
    product missed are a number looked up for its last day.  ``in_spread``
    says whether its newest comparable price still counts in the spread.
    """
    seen = _dated(ok_rows(history))
    days = (seen.groupBy("retailer", "date").agg(F.count(F.lit(1)).alias("_rows"))
            .select("retailer", F.col("date").alias("last_day"), F.row_number().over(
                Window.partitionBy("retailer").orderBy(F.desc("date"))).cast("bigint").alias("_place")))
    gone = (seen.groupBy(*PRODUCT).agg(F.max("date").alias("last_day")).join(days, ["retailer", "last_day"])
            .withColumn("missed_days", F.col("_place") - 1).filter(F.col("missed_days") >= missed))
    comparable = comparable_rows(history).select(*COMPARABLE_COLUMNS)
    paired = (format_sums(comparable, FORMAT_KEYS).filter((F.col("_full_n") > 0) & (F.col("_zero_n") > 0))
              .select(*[F.col(c).alias(f"_{c}") for c in FORMAT_KEYS], F.lit(True).alias("_paired")))
    same_format = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FORMAT_KEYS]
    return (gone.join(comparable.select(*PRODUCT, *FORMAT_KEYS, "sugar_class"), PRODUCT, "left")
            .join(paired, same_format, "left")
            .select(*PRODUCT, "last_day", "missed_days", *FORMAT_KEYS, F.coalesce(
                F.col("_paired") & F.col("sugar_class").isin("full", "zero"), F.lit(False)).alias("in_spread")))


def multipack_saving(history: DataFrame) -> DataFrame:
    """How much less each multipack costs per litre than the single unit of the same size, container and class."""
    keys = ["retailer", "sugar_class", "pack", "container"]
    means = comparable_rows(history, COMPARABLE_COLUMNS).groupBy(*keys, "pack_count").agg(
        F.sum(exact_units(F.col("unit_price"))).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    single = F.max(F.when(F.col("pack_count") == 1, F.struct("_sum", "_n"))).over(Window.partitionBy(*keys))
    paired = means.withColumn("_single", single).filter((F.col("pack_count") > 1) & F.col("_single").isNotNull())
    multi_l, single_l, _, dearer = mean_figures(*[F.col(c) for c in ("_sum", "_n", "_single._sum", "_single._n")])
    return paired.select(*keys, "pack_count", multi_l.alias("multi_per_litre"), single_l.alias("single_per_litre"),
                         (F.lit(0.0) - dearer).alias("saving_pct"))


def hero_packs(history: DataFrame) -> DataFrame:
    """Per retailer, brand and format: on how many days the cheapest full and zero drinks cost the same per litre.

    Only days with both count.  A run of matched days ends at a counted day
    without a match, so numbering the days by the misses before them puts each
    run in a group of its own.
    """
    branded = core_products(history).filter(F.col("spread_ready") & ~F.col("brand").isin("", "Unknown"))
    closes = newest_per_product(_dated(branded), keys=(*PRODUCT, "date"), needed=FORMAT_KEYS + ["sugar_class", "brand"])
    group = ["retailer", F.lower("brand").alias("brand"), *FORMAT_KEYS]
    keys = ["retailer", "brand", *FORMAT_KEYS]
    lowest = [F.min(F.when(F.col("sugar_class") == c, F.col("unit_price"))).alias(c) for c in ("full", "zero")]
    days = (closes.select(*group, "date", "sugar_class", "unit_price").groupBy(*keys, "date").agg(*lowest)
            .filter(F.col("full").isNotNull() & F.col("zero").isNotNull())
            .select(*keys, "date", (F.col("full") == F.col("zero")).alias("matched")))
    so_far = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (days.withColumn("_run", F.count_if(~F.col("matched")).over(so_far)).groupBy(*keys, "_run")
            .agg(F.count(F.lit(1)).alias("_days"), F.count_if("matched").alias("_matched"),
                 F.max(F.struct("date", "matched")).alias("_last")))
    return (runs.groupBy(*keys).agg(
        F.sum("_days").alias("days"), F.sum("_matched").alias("matched_days"),
        F.max("_matched").alias("longest_match"), F.max("_last").alias("_last"))
        .select(*keys, "days", "matched_days", (F.col("matched_days") / F.col("days")).alias("share"),
                "longest_match", F.col("_last.matched").alias("matched_now")))


def price_mix(history: DataFrame) -> DataFrame:
    """Per retailer and month: how the mean price per litre changed, by price and by range.

    A month is compared with the retailer's previous month that has prices.
    Products priced in both give the price effect; what is left of the change
    comes from products that joined or left.  All amounts are exact until they
    are rounded to 4 places.
    """
    priced = _dated(core_products(history).filter(F.col("spread_ready"))).withColumn("month", F.trunc("date", "month").cast("date"))
    closes = newest_per_product(priced, keys=(*PRODUCT, "month"), needed=[]).select(
        *PRODUCT, "month", exact_units(F.col("unit_price")).alias("_price"))
    product = Window.partitionBy(*PRODUCT).orderBy("month")
    moved = closes.select("retailer", "month", "_price", F.lag("month").over(product).alias("_seen"),
                          (F.col("_price") - F.lag("_price").over(product)).alias("_move"))
    sums = moved.groupBy("retailer", "month", "_seen").agg(
        F.sum("_price").alias("_sum"), F.count(F.lit(1)).alias("_n"), F.sum("_move").alias("_move"))
    # The rest works on a few rows per retailer and month.
    earlier = (Window.partitionBy("retailer").orderBy(F.unix_date("month")).rangeBetween(Window.unboundedPreceding, -1))
    both = F.col("_seen") == F.col("previous_month")
    months = (sums.withColumn("previous_month", F.max("month").over(earlier)).groupBy("retailer", "month", "previous_month")
              .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"), F.sum(F.when(both, F.col("_move"))).alias("_move"),
                   F.coalesce(F.sum(F.when(both, F.col("_n"))), F.lit(0)).alias("kept")))
    by_month = Window.partitionBy("retailer").orderBy("month")
    paired = (months.withColumns({"_old": F.lag("_sum").over(by_month), "_m": F.lag("_n").over(by_month)})
              .filter(F.col("previous_month").isNotNull()))
    new, n, old, m, move, kept = (F.col(c).cast(WIDE) for c in ("_sum", "_n", "_old", "_m", "_move", "kept"))
    change = new * m - old * n

    def amount(num, den, name):
        rounded = round_ratio_half_away(num, den * F.lit(10 ** (UNIT_PLACES - 4)).cast(WIDE))
        return (rounded.cast("double") / 10_000).alias(name)

    return paired.select(
        "retailer", "month", "previous_month", "kept", amount(new, n, "mean_price"), amount(change, n * m, "change"),
        amount(move, kept, "price_effect"), amount(change * kept - move * n * m, n * m * kept, "mix_effect"))
