"""Page-level steps: repeated deliveries, extraction result, validation verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefn import utc_date

from .cards import clean_cards
from .common import one_row_join
from .html_cards import card_rows, page_rows, parse_pages
from .observations import failure_status

# A page that repeats an earlier one has the same values in these columns.
REPEAT_KEYS = ["run_id", "query_idx", "http_status", "error_type", "body_hash"]

EXTRACT_COLUMNS = ["page_id", "run_id", "query_idx", "card_pos", "sku", "brand", "name", "pack",
                   "base_price", "promo", "url"]


def with_body_hash(pages: DataFrame) -> DataFrame:
    """Add the SHA-256 of each body (NULL for no body), so bodies compare by a short key."""
    return pages.withColumn("body_hash", F.sha2(F.col("html"), 256))


def first_delivery(pages: DataFrame, keys=REPEAT_KEYS) -> DataFrame:
    """Keep the smallest page_id of each group of pages equal in ``keys`` (NULLs equal).

    ``pages`` must carry ``body_hash``; it is a page-level table without bodies,
    so the shuffle moves small rows only.
    """
    w = Window.partitionBy(*keys).orderBy("page_id")
    return pages.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1).drop("_copy")


def checked_pages(pages: DataFrame) -> DataFrame:
    """The first delivery of every page, with what parsing its body gave."""
    return first_delivery(page_rows(parse_pages(pages)))


class ParsedPages:
    """The pages of one input, each body parsed once and the result kept for reuse."""

    def __init__(self, pages: DataFrame | None = None, parsed: DataFrame | None = None):
        """From captured pages, or from parse results that are stored already and need no cache."""
        self.parsed = parse_pages(pages).persist() if parsed is None else parsed
        self.pages = page_rows(self.parsed)
        self.kept_pages = first_delivery(self.pages)
        self.raw_cards = card_rows(self.parsed)

    def cards(self, dedupe: bool = True) -> DataFrame:
        """Cleaned card rows; with ``dedupe`` only cards of first deliveries."""
        raw = self.raw_cards
        if dedupe:
            raw = raw.join(self.kept_pages.select("page_id"), "page_id", "left_semi")
        return clean_cards(raw)

    def unpersist(self):
        self.parsed.unpersist()


def extract_cards(pages: DataFrame) -> DataFrame:
    """Every card of every fetched page with a body, repeats of a page dropped."""
    parsed = ParsedPages(pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull()))
    return parsed.cards(dedupe=True).select(*EXTRACT_COLUMNS)


# Verdicts of pages that are set aside instead of processed.
QUARANTINE_VERDICTS = ["unknown_retailer", "unknown_query", "repeat", "no_body"]


def write_quarantine(verdicts: DataFrame, path: str) -> None:
    """Write the pages that cannot be processed (any verdict but ok or failed) to ``path``."""
    (verdicts.filter(F.col("verdict").isin(*QUARANTINE_VERDICTS))
     .write.mode("overwrite").parquet(path))


def page_verdicts(pages: DataFrame, retailers: DataFrame, terms: DataFrame) -> DataFrame:
    """Validation verdict per page: unknown_retailer, unknown_query, repeat, no_body, failed, ok."""
    known = retailers.select(F.col("retailer").alias("_r")).distinct()
    term = terms.select(F.col("query_idx").alias("_qi"),
                        F.col("query").alias("_term")).dropDuplicates(["_qi"])
    slim = with_body_hash(pages).drop("html")
    first = F.min("page_id").over(Window.partitionBy("run_id", "query_idx", "body_hash"))
    checked = (slim
               .join(known, slim.retailer == known._r, "left")
               .join(term, slim.query_idx == term._qi, "left")
               .withColumn("_first", first))
    verdict = (F.when(F.col("_r").isNull(), "unknown_retailer")
               .when(F.col("_qi").isNull() | ~F.col("query").eqNullSafe(F.col("_term")), "unknown_query")
               .when(F.col("page_id") > F.col("_first"), "repeat")
               .when((F.col("http_status") == 200) & F.col("body_hash").isNull(), "no_body")
               .when(F.col("http_status").isNull() | (F.col("http_status") != 200), "failed")
               .otherwise("ok"))
    return checked.withColumn("verdict", verdict).select(
        "page_id", "retailer", "run_id", "query_idx", "scraped_at", "http_status", "verdict")


def capture_gaps(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Retailer-days on which a search term got no usable page (status 200 with a body).

    A retailer-day is any UTC date on which the retailer has a captured page.
    Every search term is expected on each of them: a term that was fetched
    without success, or not fetched at all, is a gap.  ``attempts`` counts the
    term's pages that day (0 when it was not fetched) and ``last_status`` is
    the status of its latest attempt: ``HTTP_<code>``, ``PARSE_ERROR:<type>``
    or ``PARSE_ERROR:EmptyBody`` (NULL when not fetched).

    Page stats are one aggregation per (retailer, day, term) with map-side
    combine; they are then gathered per retailer-day into a short array (one
    entry per term fetched that day), which is also what defines the
    retailer-days, so the pages are read once.  The expected terms come from
    the search-term catalogue, gathered into one array, and meet the fetched
    ones by grouping: no pairing of large inputs.
    """
    dated = pages.select(
        "retailer", "query_idx", "page_id", "scraped_at", "http_status", "error_type",
        utc_date(F.col("scraped_at")).alias("date"), F.col("html").isNotNull().alias("_body"))
    status = failure_status(F.col("http_status"), F.col("error_type"), F.col("_body"))
    stats = dated.groupBy("retailer", "date", "query_idx").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if((F.col("http_status") == 200) & F.col("_body")).alias("_ok"),
        F.max(F.struct("scraped_at", "page_id", status.alias("status"))).alias("_last"))
    seen = F.struct("attempts", "_ok", F.col("_last.status").alias("status"))
    seen_type = "struct<attempts:bigint,_ok:bigint,status:string>"
    per_day = stats.groupBy("retailer", "date").agg(F.collect_list(F.struct(
        "query_idx", F.lit(None).cast("struct<query:string>").alias("term"), seen.cast(seen_type).alias("seen")))
        .alias("_seen"))
    term_list = terms.agg(F.collect_set(F.struct(
        "query_idx", F.struct("query").alias("term"), F.lit(None).cast(seen_type).alias("seen"))).alias("_terms"))
    # A fetched page without a term number belongs to no term.
    fetched = F.filter("_seen", lambda s: s["query_idx"].isNotNull())
    expected = (one_row_join(per_day, term_list)
                .select("retailer", "date", F.inline(F.concat(fetched, "_terms")))
                .groupBy("retailer", "date", "query_idx")
                .agg(F.collect_set("term").alias("_terms"), F.max("seen").alias("_s")))
    return expected.filter(F.coalesce(F.col("_s._ok"), F.lit(0)) == 0).select(
        "retailer", "date", "query_idx", F.inline("_terms"),
        F.coalesce(F.col("_s.attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.col("_s.status").alias("last_status"))
