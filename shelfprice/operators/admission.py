"""Admission of cards into a run: brand list, price test, first sighting, per-page cap.

The capture loop walks a run's pages in search-term order and each page's
cards in position order.  A card is skipped when its SKU was already seen in
the run, when its brand is not listed, or when it has no price; otherwise the
SKU is marked seen and admitted, unless the page has already admitted ``cap``
new SKUs, in which case that SKU stays seen (lost for the run) and the rest of
the page is skipped.

Spark form:

* eligibility (brand and price) is a narrow filter plus a semi join against
  the small brand list;
* without a cap, the first eligible card of each (run, SKU) is a grouped
  minimum with map-side partial aggregation, so a SKU that fills a third of
  all rows is combined before the shuffle;
* with a cap, the loop itself is replayed per run as a fold over the run's
  eligible cards in (page, position) order; a run's cards are bounded by
  the number of search terms times the cards on a page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import one_row_join

DEFAULT_CAP = 60
# Parts in which a page's SKUs are cut before the page as a whole is.
CUT_BUCKETS = 64


def _brand_keys(brands: DataFrame) -> DataFrame:
    return brands.select(F.lower(F.col("brand")).alias("_brand_key")).distinct()


def _card_brand_key(brand_col: str):
    return F.lower(F.coalesce(F.col(brand_col), F.lit("")))


def brand_filter(cards: DataFrame, brands: DataFrame, brand_col: str = "brand") -> DataFrame:
    """Cards whose brand, lower-cased (NULL as ''), equals a listed brand lower-cased.

    An empty brand list keeps every card.
    """
    return (with_brand_flag(cards, brands, brand_col, "_branded")
            .filter(F.col("_branded")).drop("_branded"))


def with_brand_flag(cards: DataFrame, brands: DataFrame, brand_col: str = "brand",
                    flag: str = "branded") -> DataFrame:
    """Add ``flag``: whether the card passes ``brand_filter`` (every row kept).

    The listed brands (distinct, lower-cased) are joined to the cards, and
    the list's size comes along as a one-row aggregate, so the empty-list
    rule is part of the plan rather than a separate job.
    """
    marks = _brand_keys(brands).withColumn("_listed", F.lit(True))
    size = brands.agg(F.count(F.lit(1)).alias("_n_brands"))
    joined = (cards.withColumn("_brand_key", _card_brand_key(brand_col))
              .join(marks, "_brand_key", "left"))
    return (one_row_join(joined, size)
            .withColumn(flag, F.coalesce(F.col("_listed"), F.lit(False)) | (F.col("_n_brands") == 0))
            .drop("_brand_key", "_listed", "_n_brands"))


def priced_cards(cards: DataFrame) -> DataFrame:
    """Cards with a readable price; 0.00 is a price."""
    return cards.filter(F.col("base_price").isNotNull())


def eligible_cards(cards: DataFrame, brands: DataFrame) -> DataFrame:
    return brand_filter(priced_cards(cards), brands)


def first_seen_sku(eligible: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """One row per (run_id, sku): the eligible card first by query_idx, then card_pos."""
    payload = payload or ["base_price"]
    fields = ["query_idx", "card_pos"] + [c for c in payload if c not in ("query_idx", "card_pos")]
    first = (eligible.groupBy("run_id", "sku")
             .agg(F.min(F.struct(*fields)).alias("_first")))
    return first.select("run_id", "sku", *[F.col(f"_first.{c}").alias(c) for c in fields])


def _cap_step(cap: int):
    """One step of the admission loop over a run's cards, as a fold over an array.

    Each element is (query_idx, sku, idx), idx being the card's place in the
    run's sorted card array.  The accumulator holds the SKUs seen in the run,
    the page being walked, how many new SKUs that page has kept, whether the
    page has stopped, and the places of the admitted cards.
    """
    def step(acc, card):
        new_page = acc["page"].isNull() | (acc["page"] != card["query_idx"])
        kept = F.when(new_page, F.lit(0)).otherwise(acc["kept"])
        stopped = F.when(new_page, F.lit(False)).otherwise(acc["stop"])
        seen_before = F.coalesce(F.array_contains(acc["seen"], card["sku"]), F.lit(False))
        skip = stopped | seen_before
        kept_now = F.when(skip, kept).otherwise(kept + 1)
        over = ~skip & (kept_now > F.lit(cap))
        return F.struct(
            F.when(skip, acc["seen"]).otherwise(
                F.concat(acc["seen"], F.array(card["sku"]))).alias("seen"),
            card["query_idx"].alias("page"),
            kept_now.alias("kept"),
            (stopped | over).alias("stop"),
            F.when(skip | over, acc["out"]).otherwise(
                F.concat(acc["out"], F.array(card["idx"]))).alias("out"))
    return step


def _admissible(eligible: DataFrame, cap: int, payload: list[str]) -> DataFrame:
    """The eligible cards that the capped loop could admit or that change its state."""
    rest = ["card_pos"] + payload
    no_sku = F.col("sku").isNull()
    if payload:
        first = F.min(F.struct(*rest))
    else:
        # Without payload a plain minimum keeps the hash aggregate; a NULL
        # position sorts first in the fold, so it wins over any number.
        first = F.struct(F.when(F.count("card_pos") < F.count(F.lit(1)), F.lit(None).cast("int"))
                         .otherwise(F.min("card_pos")).alias("card_pos"))
    firsts = (eligible
              .groupBy("run_id", "query_idx", "sku", F.when(no_sku, F.struct(*rest)).alias("_same"))
              .agg(first.alias("_f"), F.count(F.lit(1)).alias("_n"))
              .select("run_id", "query_idx", "sku", "_f", F.explode(F.array_repeat(
                  F.lit(True), F.when(no_sku, F.col("_n")).otherwise(F.lit(1)).cast("int"))).alias("_one")))
    per_run = Window.partitionBy("run_id")
    # Counted on the cards as they come: this reads two columns of them, and counting
    # repeats of cards without a page number only loosens the cut.
    pages = (eligible.groupBy("run_id", "query_idx").agg(F.count(F.lit(1)).alias("_cards"))
             .withColumn("_n0", F.coalesce(F.sum(F.when(F.col("query_idx").isNull(), F.col("_cards")))
                                           .over(per_run), F.lit(0)))
             .withColumn("_p", F.dense_rank().over(per_run.orderBy(F.col("query_idx").asc_nulls_last())))
             .select("run_id", "query_idx", "_n0", "_p"))
    on = (F.col("f.run_id").eqNullSafe(F.col("g.run_id")) &
          F.col("f.query_idx").eqNullSafe(F.col("g.query_idx")))
    numbered = firsts.alias("f").join(pages.alias("g"), on).select("f.*", "g._n0", "g._p")
    order = [F.col("_f.card_pos").asc_nulls_first(), F.col("sku").asc_nulls_first(), F.col("_f").asc_nulls_first()]
    limit = F.lit(cap + 1) * F.col("_p") + F.col("_n0")
    kept = numbered.withColumn("_bucket", F.pmod(F.xxhash64("sku", "_f"), F.lit(CUT_BUCKETS)))
    for keys in (["run_id", "query_idx", "_bucket"], ["run_id", "query_idx"]):
        kept = (kept.withColumn("_k", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
                .filter(F.col("query_idx").isNull() | (F.col("_k") <= limit)))
    return kept.select("run_id", "query_idx", "sku", *[F.col(f"_f.{c}").alias(c) for c in rest])


def sku_cap(eligible: DataFrame, cap: int | None = DEFAULT_CAP,
            payload: list[str] | None = None) -> DataFrame:
    """Cards admitted by the sequential loop with at most ``cap`` new SKUs per page.

    ``cap=None`` admits every first sighting (``first_seen_sku``).  Returns
    run_id, sku, query_idx, card_pos and the ``payload`` columns of the
    admitted card.

    With a cap, each page depends on what earlier pages of its run consumed,
    so the loop is replayed per run: the run's cards are gathered into one
    array sorted by (query_idx, card_pos) and folded with ``aggregate``.
    Before that, every card that can never be admitted is dropped, which
    bounds the array by the cap and the number of pages, not by the data:

    - only a SKU's first card on a page can be admitted there (a later one is
      either seen already or past the page's stop), so cards are first cut to
      one per (run, page, SKU) with map-side combine; cards without a SKU are
      each new and keep their multiplicity;
    - page ``p`` of a run stops at its ``cap + 1``-th new SKU, and before that
      it can only skip SKUs marked on earlier pages (at most ``cap + 1`` per
      page, plus the cards without a page number, which come first and each
      act as a page of their own), so only its first
      ``(cap + 1) * p + n0`` distinct SKUs matter.

    Page numbers come from a small table of (run, page), so a run that holds
    a third of all rows is split by page for the cut; a page's repeats are
    combined map-side before its shuffle, and its distinct SKUs are cut in
    ``CUT_BUCKETS`` parts first, so no task holds a whole large page.
    """
    payload = [c for c in (payload or []) if c not in ("run_id", "sku", "query_idx", "card_pos")]
    if cap is None:
        return first_seen_sku(eligible, payload)
    fields = ["query_idx", "card_pos", "sku"] + payload
    runs = _admissible(eligible, cap, payload).groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("_cards"))
    slim = F.transform(F.col("_cards"), lambda c, i: F.struct(
        c["query_idx"].alias("query_idx"), c["sku"].alias("sku"), i.alias("idx")))
    start = F.struct(
        F.array().cast("array<string>").alias("seen"),
        F.lit(None).cast("int").alias("page"),
        F.lit(0).alias("kept"),
        F.lit(False).alias("stop"),
        F.array().cast("array<int>").alias("out"))
    places = F.aggregate(slim, start, _cap_step(cap), lambda acc: acc["out"])
    admitted = F.transform(places, lambda i: F.element_at(F.col("_cards"), i + 1))
    cards = runs.select("run_id", F.explode(admitted).alias("_c"))
    return cards.select("run_id", F.col("_c.sku").alias("sku"), F.col("_c.query_idx").alias("query_idx"),
                        F.col("_c.card_pos").alias("card_pos"),
                        *[F.col(f"_c.{c}").alias(c) for c in payload])


def admission_funnel(cards: DataFrame, brands: DataFrame, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """Per run: cards seen, branded, eligible, distinct eligible SKUs, admitted, lost to the cap.

    The card counts and the distinct eligible SKUs come from one two-level
    aggregation (per run and SKU with map-side combine, then per run); the
    admitted count from the admission step itself, so the funnel always
    agrees with what admission does.
    """
    flagged = with_brand_flag(cards, brands).withColumn(
        "_eligible", F.col("branded") & F.col("base_price").isNotNull())
    per_sku = flagged.groupBy("run_id", "sku").agg(
        F.count(F.lit(1)).alias("_cards"),
        F.count_if(F.col("branded")).alias("_branded"),
        F.count_if(F.col("_eligible")).alias("_eligible"))
    counts = per_sku.groupBy("run_id").agg(
        F.sum("_cards").alias("cards"), F.sum("_branded").alias("branded"),
        F.sum("_eligible").alias("eligible"),
        F.count_if(F.col("_eligible") > 0).alias("distinct_eligible"))
    eligible = flagged.filter(F.col("_eligible")).drop("_eligible", "branded")
    admitted = (sku_cap(eligible, cap).groupBy("run_id")
                .agg(F.count(F.lit(1)).alias("admitted")))
    zero = F.lit(0).cast("bigint")
    return (counts.join(admitted, "run_id", "left")
            .select("run_id", F.col("cards").cast("bigint"), F.col("branded").cast("bigint"),
                    F.col("eligible").cast("bigint"),
                    F.coalesce(F.col("distinct_eligible"), zero).cast("bigint").alias("distinct_eligible"),
                    F.coalesce(F.col("admitted"), zero).cast("bigint").alias("admitted"))
            .withColumn("capped", F.col("distinct_eligible") - F.col("admitted")))


def search_term_yield(cards: DataFrame, brands: DataFrame) -> DataFrame:
    """Per retailer and search term: its runs, the products it finds, and those that no other term finds.

    A find is a product with an eligible card under the term in one run,
    however many cards it has there.  The terms that find a product in a run
    are compared within that product's few rows.
    """
    eligible = F.col("branded") & F.col("base_price").isNotNull()
    finds = (with_brand_flag(cards, brands)
             .groupBy("retailer", "query", "run_id", F.when(eligible, F.col("sku")).alias("sku"))
             .agg(F.count(F.lit(1)).alias("_cards")))
    in_run = Window.partitionBy("run_id", "sku")
    alone = F.min("query").over(in_run) == F.max("query").over(in_run)
    # Rows without an eligible card have no product and would all share one window, so they go around it.
    found = finds.filter(F.col("sku").isNotNull()).withColumn("_alone", alone)
    others = finds.filter(F.col("sku").isNull()).withColumn("_alone", F.lit(False))
    return (found.unionByName(others).groupBy("retailer", "query")
            .agg(F.count_distinct("run_id").alias("runs"), F.count("sku").alias("finds"),
                 F.count_if("_alone").alias("only_here"))
            .withColumn("only_share", F.try_divide("only_here", "finds")))
