"""The three marts over the observation history: latest prices, spread, trend.

All functions take the *typed* history (``scraped_at`` a timestamp, see
``sources.history.typed_history``).  Ranking to the newest row per product is
a ``row_number() = 1`` window, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle, so a product with a huge number of
rows is cut to one row per map task before it is moved.  Full and zero prices
are matched by one conditional aggregation per format, never by a self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import (UNIT_PLACES, WIDE, cents, exact_units, mean_from_cents,
                                 round_ratio_half_away)
from ..functions.timefn import utc_date

FORMAT_KEYS = ["pack", "container", "pack_count"]
TREND_KEYS = ["date", "variant", "pack", "pack_count"]

LATEST_COLUMNS = ["retailer", "product_id", "brand", "variant", "pack", "pack_count", "container",
                  "sugar_class", "base_price", "unit_price", "total_litres", "is_flavoured",
                  "clubcard_price_text", "scraped_at"]
COMPARABLE_COLUMNS = ["retailer", "product_id", "scraped_at", "sugar_class", "pack", "container",
                      "pack_count", "unit_price"]
SPREAD_COLUMNS = ["pack", "container", "pack_count", "full_per_litre", "zero_per_litre",
                  "spread_per_litre", "spread_pct"]

# Columns that only decide between rows equal in everything the ranking names,
# so that the pick never depends on row order.  Rows equal on a prefix of this
# list that covers a query's output columns give that query the same output,
# so each ranking sorts only on the prefix it needs (and reads only those
# columns); the most often needed come first.
TIE_BREAK_COLUMNS = ["sugar_class", "pack", "container", "pack_count", "currency", "market",
                     "variant", "brand", "total_litres", "is_flavoured", "source_url",
                     "unit_price_basis", "deposit", "sugar_g_per_serving", "status"]


def tie_break_prefix(needed=None) -> list[str]:
    """The shortest prefix of ``TIE_BREAK_COLUMNS`` holding every column of ``needed`` (all if None)."""
    if needed is None:
        return list(TIE_BREAK_COLUMNS)
    last = max([TIE_BREAK_COLUMNS.index(c) for c in needed if c in TIE_BREAK_COLUMNS], default=-1)
    return TIE_BREAK_COLUMNS[:last + 1]


def latest_order(needed=None):
    """Newest first; equal times go to the later run (no run id is oldest); then the
    row whose price, unit price, title and promotion sort first, NULL first; then
    the tie-break columns that ``needed`` requires, ascending."""
    order = [F.col("scraped_at").desc_nulls_last(), F.col("run_id").desc_nulls_last(),
             F.col("base_price").asc_nulls_first(), F.col("unit_price").asc_nulls_first(),
             F.col("title").asc_nulls_first(), F.col("clubcard_price_text").asc_nulls_first()]
    return order + [F.col(c).asc_nulls_first() for c in tie_break_prefix(needed)]


# Columns the latest, spread and trend marts read from the history (ranking
# and tie-break columns included); caches of the history keep only these.
MART_INPUT_COLUMNS = ["scraped_at", "run_id", "retailer", "product_id", "brand", "variant",
                      "sugar_class", "pack", "container", "pack_count", "title", "base_price",
                      "unit_price", "clubcard_price_text", "total_litres", "is_flavoured",
                      "currency", "market", "status"]


def mart_input(history: DataFrame) -> DataFrame:
    """OK rows of the history, projected to what the marts and reports read."""
    return ok_rows(history).select(*MART_INPUT_COLUMNS)


def ok_rows(history: DataFrame) -> DataFrame:
    return history.filter(F.col("status") == "OK")


def core_products(history: DataFrame) -> DataFrame:
    """Unflavoured OK rows (NULL flag dropped), flagged ``spread_ready`` when priced per litre."""
    return (ok_rows(history).filter(F.col("is_flavoured") == F.lit(False))
            .withColumn("spread_ready", F.col("unit_price").isNotNull()))


def newest_per_product(rows: DataFrame, keys=("retailer", "product_id"), needed=None) -> DataFrame:
    """The first row per key in ``latest_order``; ``needed`` names the output columns
    the caller keeps (None: all), which bounds the tie-break columns."""
    present = [c for c in tie_break_prefix(needed) if c in rows.columns]
    w = Window.partitionBy(*keys).orderBy(*latest_order(present))
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_rows(history: DataFrame, needed=None) -> DataFrame:
    """Newest OK row per (retailer, product_id), all columns kept."""
    return newest_per_product(ok_rows(history), needed=needed)


def latest_prices(history: DataFrame) -> DataFrame:
    return latest_rows(history, LATEST_COLUMNS).select(*LATEST_COLUMNS)


def last_seen(history: DataFrame) -> DataFrame:
    """Time of the newest OK row per (retailer, product_id), without ranking."""
    return ok_rows(history).groupBy("retailer", "product_id").agg(F.max("scraped_at").alias("scraped_at"))


def comparable_rows(history: DataFrame, needed=COMPARABLE_COLUMNS) -> DataFrame:
    """Newest unflavoured, priced-per-litre OK row per product; filtered before ranking."""
    usable = core_products(history).filter(F.col("spread_ready"))
    return newest_per_product(usable, needed=needed)


def products_with_comparable(history: DataFrame, needed=COMPARABLE_COLUMNS) -> DataFrame:
    """One row per product: its newest comparable row if it has one, else its newest OK row.

    ``_comparable`` is true exactly on the rows ``comparable_rows`` returns,
    because comparable rows rank first and keep ``latest_order`` among
    themselves.  One ranking, so one shuffle, gives both the products tracked
    (every row) and the comparable rows (the flagged ones).
    """
    usable = F.coalesce((F.col("is_flavoured") == F.lit(False)) & F.col("unit_price").isNotNull(),
                        F.lit(False))
    rows = ok_rows(history).withColumn("_comparable", usable)
    present = [c for c in tie_break_prefix(needed) if c in rows.columns]
    w = Window.partitionBy("retailer", "product_id").orderBy(
        F.col("_comparable").desc(), *latest_order(present))
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_comparable(history: DataFrame) -> DataFrame:
    return comparable_rows(history).select(*COMPARABLE_COLUMNS)


def _two_place_mean(col):
    """Mean of a column of two-decimal amounts, from integer cents when every value has two decimals."""
    on_grid = F.max(F.abs(col * 100 - F.round(col * 100))) <= F.lit(1e-6)
    return F.when(on_grid, mean_from_cents(F.sum(cents(col)), F.count(col))).otherwise(F.avg(col))


def format_sums(comparable: DataFrame, keys: list[str], *extra: Column) -> DataFrame:
    """Per format: exact sums and counts of full and zero unit prices, plus row count.

    ``extra`` aggregate columns are computed in the same pass.
    """
    full = F.when(F.col("sugar_class") == "full", F.col("unit_price"))
    zero = F.when(F.col("sugar_class") == "zero", F.col("unit_price"))
    return comparable.groupBy(*keys).agg(
        F.sum(exact_units(full)).alias("_full_sum"), F.count(full).alias("_full_n"),
        F.sum(exact_units(zero)).alias("_zero_sum"), F.count(zero).alias("_zero_n"),
        _two_place_mean(full).alias("full_mean"), _two_place_mean(zero).alias("zero_mean"),
        F.count(F.lit(1)).alias("_rows"), *extra)


def format_prices(comparable: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    keys = (extra_keys or []) + FORMAT_KEYS
    return format_sums(comparable, keys).select(*keys, "full_mean", "zero_mean")


def paired_formats(formats: DataFrame) -> DataFrame:
    return formats.filter(F.col("full_mean").isNotNull() & F.col("zero_mean").isNotNull())


def mean_figures(sum_a: Column, n_a: Column, sum_b: Column, n_b: Column) -> tuple[Column, Column, Column, Column]:
    """Two means, their difference (2 places) and the difference in percent of the second (1 place).

    The sums are those of ``exact_units``.  Every figure comes from the exact
    means and rounds halves away from zero; the percentage of a zero mean is NULL.
    """
    a, b, n, m = (c.cast(WIDE) for c in (sum_a, sum_b, n_a, n_b))
    difference = a * m - b * n
    per_cent = F.lit(10 ** (UNIT_PLACES - 2)).cast(WIDE)
    places = [round_ratio_half_away(num, den * per_cent).cast("double") / 100
              for num, den in ((a, n), (b, m), (difference, n * m))]
    return *places, F.when(b != 0, round_ratio_half_away(difference * 1000, n * b).cast("double") / 10)


def spread_from_sums(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Rounded spread figures of the formats with full and zero prices."""
    figures = mean_figures(*[F.col(c) for c in ("_full_sum", "_full_n", "_zero_sum", "_zero_n")])
    paired = sums.filter((F.col("_full_n") > 0) & (F.col("_zero_n") > 0))
    return paired.select(*keys, *[f.alias(n) for f, n in zip(figures, SPREAD_COLUMNS[3:])])


def sugar_tax_spread(history: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Full against zero price per litre for each pack format with both."""
    keys = (extra_keys or []) + FORMAT_KEYS
    comparable = comparable_rows(history, COMPARABLE_COLUMNS + keys)
    return spread_from_sums(format_sums(comparable, keys), keys)


def price_trend(history: DataFrame, extra_keys: list[str] | None = None,
                tail_keys: list[str] | None = None) -> DataFrame:
    """Daily mean base price and price per litre per variant and pack (unflavoured OK rows).

    ``extra_keys`` go between the date and the variant, ``tail_keys`` after
    the pack count (for example currency and container).
    """
    rows = core_products(history).withColumn("date", utc_date(F.col("scraped_at")))
    keys = ["date"] + (extra_keys or []) + ["variant", "pack", "pack_count"] + (tail_keys or [])
    return rows.groupBy(*keys).agg(
        _two_place_mean(F.col("base_price")).alias("base_price"),
        _two_place_mean(F.col("unit_price")).alias("price_per_litre"))
