"""One function per named query: ``(spark, tables_dir) -> DataFrame``.

Each function reads the input tables it needs from ``tables_dir`` (Parquet
files named after the tables) and returns a lazy DataFrame; nothing is
collected.  The functions are thin compositions of the operators, so a job
that needs several results (the daily run, the report refresh) reuses the
same building blocks.

Queries that write (history stores, marts, quarantine tables) write into a
fresh folder under the session's ``spark.checkpoint.dir`` and return what
they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.timefn import iso_utc_text, to_second, utc_date
from .operators import admission as A
from .operators import analytics as AN
from .operators import cards as C
from .operators import marts as M
from .operators import observations as O
from .operators import pages as P
from .operators import price_moves as PM
from .operators import reports as R
from .operators import runs as RU
from .operators import shelf as SH
from .plans import daily as DAILY
from .plans import release as REL
from .plans import reports as REPORTS
from .session import work_dir
from .sources import history as H
from .sources import marts as MS
from .sources import rebuild as RB
from .sources import tables as TB

CARD_KEYS = C.CARD_KEYS
CAP = A.DEFAULT_CAP


# ---------------------------------------------------------------- inputs

def _cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned card rows of the card feed (every row kept)."""
    return C.clean_cards(TB.card_feed(spark, tables_dir))


def _enriched(spark, tables_dir):
    return C.enrich(_cards(spark, tables_dir))


def _eligible(spark, tables_dir):
    return A.eligible_cards(_cards(spark, tables_dir), TB.brands(spark, tables_dir))


def _stored(spark, tables_dir):
    """The stored history as written (``scraped_at`` text)."""
    return TB.price_history(spark, tables_dir)


def _history(spark, tables_dir):
    """The stored history, typed (``scraped_at`` an instant)."""
    return H.typed_history(_stored(spark, tables_dir))


def _feed_observations(spark, tables_dir, cap=CAP):
    return RU.admitted_observations(_cards(spark, tables_dir), TB.brands(spark, tables_dir),
                                    TB.retailers(spark, tables_dir), cap)


def _parsed(spark, tables_dir):
    return P.ParsedPages(TB.captured_pages(spark, tables_dir))


def _run_records(spark, tables_dir, cap=CAP):
    return RU.run_records(_parsed(spark, tables_dir), TB.brands(spark, tables_dir),
                          TB.retailers(spark, tables_dir), cap)


# ---------------------------------------------------------------- card rules

def card_sku(spark, tables_dir):
    """SKU of every feed card: its data-testid without the card-wrapper prefix."""
    return _cards(spark, tables_dir).select(*CARD_KEYS, "sku")


def card_price(spark, tables_dir):
    """Shelf price read from each card title (first euro amount with two decimals)."""
    return _cards(spark, tables_dir).select(*CARD_KEYS, "base_price")


def card_name(spark, tables_dir):
    """Product name of each card: the title before its first comma, trimmed."""
    return _cards(spark, tables_dir).select(*CARD_KEYS, "name")


def card_pack(spark, tables_dir):
    """Pack size text of each card: the first parenthesised part of its name."""
    return _cards(spark, tables_dir).select(*CARD_KEYS, "pack")


def card_promo(spark, tables_dir):
    """Promotion text of each card: badge title, else badge text."""
    return _cards(spark, tables_dir).select(*CARD_KEYS, "promo")


def clean_cards(spark, tables_dir):
    """Every feed card typed: SKU, brand, name, pack, price, promotion and link."""
    return _cards(spark, tables_dir).select(*C.CLEAN_COLUMNS)


def sugar_class(spark, tables_dir):
    """Full-sugar, zero-sugar or diet class of each card's product, from its name."""
    return _enriched(spark, tables_dir).select(*CARD_KEYS, "sugar_class")


def product_variant(spark, tables_dir):
    """Variant label of each card's product (Cherry, Vanilla, Zero Sugar, ...)."""
    return _enriched(spark, tables_dir).select(*CARD_KEYS, "variant")


def flavour_flag(spark, tables_dir):
    """Whether each card's product is flavoured (cherry or vanilla)."""
    return _enriched(spark, tables_dir).select(*CARD_KEYS, "is_flavoured")


def container_type(spark, tables_dir):
    """Container of each card's product (Can, Glass or PET), from name and pack."""
    return _enriched(spark, tables_dir).select(*CARD_KEYS, "container")


def pack_count(spark, tables_dir):
    """Units per pack of each card's product (twin pack, N pack, else 1)."""
    return _enriched(spark, tables_dir).select(*CARD_KEYS, "pack_count")


def unit_litres(spark, tables_dir):
    """Unit size in litres of each card's product, from its name."""
    return _enriched(spark, tables_dir).select(*CARD_KEYS, "unit_litres")


def total_litres(spark, tables_dir):
    """Litres in each card's whole pack: unit size times units, to 4 places."""
    return _enriched(spark, tables_dir).select(*CARD_KEYS, "total_litres")


def price_per_litre(spark, tables_dir):
    """Each card's shelf price per litre, to 2 places."""
    return _enriched(spark, tables_dir).select(*CARD_KEYS, "unit_price")


def enrich_products(spark, tables_dir):
    """Every feed card with all product rules applied, none dropped."""
    return _enriched(spark, tables_dir).select(
        *CARD_KEYS, "sku", "name", "pack", "base_price", "sugar_class", "variant",
        "is_flavoured", "container", "pack_count", "total_litres", "unit_price")


def search_url(spark, tables_dir):
    """Provenance search URL of every retailer for every search term."""
    return O.search_urls(TB.retailers(spark, tables_dir), TB.search_terms(spark, tables_dir))


# ---------------------------------------------------------------- admission

def brand_filter(spark, tables_dir):
    """Feed cards whose brand is on the brand list (case ignored)."""
    kept = A.brand_filter(_cards(spark, tables_dir), TB.brands(spark, tables_dir))
    return kept.select(*CARD_KEYS, "sku", "brand")


def priced_cards(spark, tables_dir):
    """Feed cards whose title carries a readable price."""
    return A.priced_cards(_cards(spark, tables_dir)).select(*CARD_KEYS, "sku", "base_price")


def first_seen_sku(spark, tables_dir):
    """Each run's first eligible card per SKU, with no cap."""
    return A.first_seen_sku(_eligible(spark, tables_dir), ["base_price"]).select(
        "run_id", "sku", "query_idx", "card_pos", "base_price")


def sku_cap(spark, tables_dir):
    """Cards each run admits under the per-page cap on new SKUs."""
    return A.sku_cap(_eligible(spark, tables_dir), CAP).select(
        "run_id", "sku", "query_idx", "card_pos")


def admission_funnel(spark, tables_dir):
    """Per run: cards seen, branded, eligible, distinct, admitted and lost to the cap."""
    return A.admission_funnel(_cards(spark, tables_dir), TB.brands(spark, tables_dir), CAP)


def search_term_yield(spark, tables_dir):
    """What each search term finds at each retailer, and what only it finds."""
    return A.search_term_yield(_cards(spark, tables_dir), TB.brands(spark, tables_dir))


def attach_retailer(spark, tables_dir):
    """Market and currency of every feed card's retailer."""
    feed = TB.card_feed(spark, tables_dir).select(*CARD_KEYS, "retailer")
    return O.attach_retailer(feed, TB.retailers(spark, tables_dir)).select(
        *CARD_KEYS, "retailer", "market", "currency")


def observations(spark, tables_dir):
    """The stored observation row of every admitted feed card."""
    return _feed_observations(spark, tables_dir).select(*O.RUN_ROW_COLUMNS)


# ---------------------------------------------------------------- pages and runs

def observation_time(spark, tables_dir):
    """Each captured page's time to the second, its ISO text and UTC date."""
    pages = TB.captured_pages(spark, tables_dir)
    observed = to_second(F.col("scraped_at"))
    return pages.select("page_id", observed.alias("observed_at"),
                        iso_utc_text(observed).alias("iso_text"),
                        utc_date(observed).alias("obs_date"))


def extract_cards(spark, tables_dir):
    """Product cards cut out of the captured page bodies, in document order."""
    return P.extract_cards(TB.captured_pages(spark, tables_dir))


def page_failures(spark, tables_dir):
    """One failure observation per page that could not be fetched, read or parsed."""
    return O.page_failures(P.checked_pages(TB.captured_pages(spark, tables_dir)),
                           TB.retailers(spark, tables_dir)).select(*O.FAILURE_COLUMNS)


def page_load(spark, tables_dir):
    """Every captured page with a validation verdict; unusable pages are quarantined."""
    path = work_dir(spark, "page-verdicts")
    P.page_verdicts(TB.captured_pages(spark, tables_dir), TB.retailers(spark, tables_dir),
                    TB.search_terms(spark, tables_dir)).write.parquet(path)
    verdicts = spark.read.parquet(path)
    P.write_quarantine(verdicts, work_dir(spark, "quarantine"))
    return verdicts


def capture_gaps(spark, tables_dir):
    """Retailer-days on which a search term got no usable page."""
    return P.capture_gaps(TB.captured_pages(spark, tables_dir), TB.search_terms(spark, tables_dir))


def run_records(spark, tables_dir):
    """All rows each run produces from its pages: observations and failure rows."""
    return _run_records(spark, tables_dir).select(*RU.RECORD_COLUMNS)


def run_summary(spark, tables_dir):
    """Per run: OK rows, all rows, and whether the run can be published."""
    parsed = _parsed(spark, tables_dir)
    records = RU.run_records(parsed, TB.brands(spark, tables_dir), TB.retailers(spark, tables_dir), CAP)
    # The run list comes from the cached parse, which holds one row per page.
    return RU.run_summary(records, parsed.pages.select("retailer", "run_id"))


def run_listing(spark, tables_dir):
    """Each run's OK rows numbered by sugar class, then price per litre."""
    return RU.run_listing(_run_records(spark, tables_dir))


# ---------------------------------------------------------------- stored history

def conform_records(spark, tables_dir):
    """Stored rows fitted to the fixed 22-column observation schema."""
    return H.conform_records(_stored(spark, tables_dir))


def history_load(spark, tables_dir):
    """The stored history with typed timestamps and observation dates."""
    return _history(spark, tables_dir)


def ok_rows(spark, tables_dir):
    """Successful observations of the stored history."""
    return M.ok_rows(_stored(spark, tables_dir))


def core_products(spark, tables_dir):
    """Unflavoured OK observations, marked when usable for the spread."""
    return M.core_products(_stored(spark, tables_dir)).select(
        "scraped_at", "retailer", "product_id", "variant", "sugar_class", "pack", "container",
        "pack_count", "base_price", "unit_price", "run_id", "spread_ready")


def history_count(spark, tables_dir):
    """Rows in the stored history, all and successful."""
    return H.history_count(_stored(spark, tables_dir))


def history_union(spark, tables_dir):
    """Stored history plus newly built observations, every row of both."""
    incoming = _feed_observations(spark, tables_dir)
    return H.history_union(_history(spark, tables_dir), incoming).select(
        "source", "scraped_at", "retailer", "product_id", "status", "base_price",
        "unit_price", "run_id")


def duplicate_observations(spark, tables_dir):
    """Observations stored more than once, with their copy counts."""
    return AN.duplicate_observations(_stored(spark, tables_dir))


# ---------------------------------------------------------------- marts

def latest_prices(spark, tables_dir):
    """Newest successful observation of every product at every retailer."""
    return M.latest_prices(_history(spark, tables_dir))


def latest_comparable(spark, tables_dir):
    """Newest comparable observation per product, filtered before ranking."""
    return M.latest_comparable(_history(spark, tables_dir))


def format_prices(spark, tables_dir):
    """Mean full-sugar and zero-sugar price per litre per pack format."""
    return M.format_prices(M.comparable_rows(_history(spark, tables_dir)))


def paired_formats(spark, tables_dir):
    """Pack formats with both a full-sugar and a zero-sugar mean price."""
    return M.paired_formats(format_prices(spark, tables_dir))


def sugar_tax_spread(spark, tables_dir):
    """How much more full-sugar drinks cost per litre than zero-sugar ones, per format."""
    return M.sugar_tax_spread(_history(spark, tables_dir))


def price_trend(spark, tables_dir):
    """Daily mean shelf price and price per litre per variant and pack."""
    return M.price_trend(_history(spark, tables_dir))


def spread_by_currency(spark, tables_dir):
    """The sugar-tax spread per format within each currency and market."""
    return M.sugar_tax_spread(_history(spark, tables_dir), extra_keys=["currency", "market"])


def trend_by_container(spark, tables_dir):
    """The daily trend with currency and container as extra keys."""
    trend = M.price_trend(_history(spark, tables_dir), extra_keys=["currency"],
                          tail_keys=["container"])
    return trend.select("date", "currency", "variant", "pack", "pack_count", "container",
                        "base_price", "price_per_litre")


def cross_retailer_comparison(spark, tables_dir):
    """Mean latest full and zero price per litre per retailer and format."""
    return AN.cross_retailer_comparison(_history(spark, tables_dir))


def promotion_frequency(spark, tables_dir):
    """Share of observed days each product carried promotion text."""
    return AN.promotion_frequency(_history(spark, tables_dir))


def promotion_depth(spark, tables_dir):
    """How far multi-buy deals cut each latest shelf price."""
    return AN.promotion_depth(M.latest_prices(_history(spark, tables_dir)))


def approx_sku_reach(spark, tables_dir):
    """Approximate distinct products per retailer and month."""
    return AN.approx_sku_reach(_history(spark, tables_dir))


def price_change_events(spark, tables_dir):
    """Days on which a product's closing shelf price changed, with old and new price."""
    return AN.price_change_events(_history(spark, tables_dir))


def promotion_calendar(spark, tables_dir):
    """Stretches of consecutive observed days with the same promotion."""
    return AN.promotion_calendar(_history(spark, tables_dir))


def price_index(spark, tables_dir):
    """Chained like-for-like shelf-price index per retailer and observed day."""
    return AN.price_index(_history(spark, tables_dir))


def retailer_price_gap(spark, tables_dir):
    """Each retailer's mean price per litre against the cheapest retailer's, per day and format."""
    return AN.retailer_price_gap(_history(spark, tables_dir))


def spread_history(spark, tables_dir):
    """The sugar-tax spread of every format as it stood at the end of each day."""
    return PM.spread_history(_history(spark, tables_dir))


def price_followers(spark, tables_dir):
    """How often each retailer's price moves are followed by each rival within a week."""
    return PM.price_followers(_history(spark, tables_dir))


def promotion_price_check(spark, tables_dir):
    """Whether a promotion's price is above the lowest of the 30 days before it."""
    return PM.promotion_price_check(_history(spark, tables_dir))


def absent_products(spark, tables_dir):
    """Products missing from their retailer's recent observed days."""
    return PM.absent_products(_history(spark, tables_dir))


def multipack_saving(spark, tables_dir):
    """How much less multipacks cost per litre than single units."""
    return PM.multipack_saving(_history(spark, tables_dir))


def hero_packs(spark, tables_dir):
    """Formats in which a retailer sells a brand's full and zero drinks at the same price."""
    return PM.hero_packs(_history(spark, tables_dir))


def price_mix(spark, tables_dir):
    """Each retailer's monthly change in mean price per litre, split into price and range."""
    return PM.price_mix(_history(spark, tables_dir))


def share_of_shelf(spark, tables_dir):
    """Each brand's share of a retailer's search results, month by month."""
    return SH.share_of_shelf(_cards(spark, tables_dir))


def extraction_drift(spark, tables_dir):
    """Card fields that go missing more often than usual, per retailer and day."""
    return SH.extraction_drift(_enriched(spark, tables_dir))


def unit_price_quantiles(spark, tables_dir):
    """Approximate median and 90th percentile price per litre per format and class."""
    return AN.unit_price_quantiles(_history(spark, tables_dir))


# ---------------------------------------------------------------- report tables

def latest_order(spark, tables_dir):
    """Latest prices numbered in report order."""
    return R.latest_order(M.latest_prices(_history(spark, tables_dir)))


def spread_order(spark, tables_dir):
    """Spread rows numbered by pack count, then pack."""
    return R.spread_order(sugar_tax_spread(spark, tables_dir))


def trend_order(spark, tables_dir):
    """Trend rows numbered by date, variant and pack."""
    return R.trend_order(price_trend(spark, tables_dir))


def spread_ranking(spark, tables_dir):
    """Formats ranked by spread, widest first, with display labels."""
    return R.spread_ranking(sugar_tax_spread(spark, tables_dir))


def spread_magnitude(spark, tables_dir):
    """Positive-spread flag and bar length of every spread row."""
    return R.spread_magnitude(sugar_tax_spread(spark, tables_dir))


def spread_kpis(spark, tables_dir):
    """Headline figures: products tracked, mean positive and widest spread, formats."""
    products = M.products_with_comparable(_history(spark, tables_dir),
                                          M.COMPARABLE_COLUMNS + M.FORMAT_KEYS)
    comparable = products.filter(F.col("_comparable"))
    spread = M.spread_from_sums(M.format_sums(comparable, M.FORMAT_KEYS), M.FORMAT_KEYS)
    return R.spread_kpis(products, spread)


def promo_count(spark, tables_dir):
    """Latest prices that carry promotion text."""
    return R.promo_count(latest_prices(spark, tables_dir))


def freshness(spark, tables_dir):
    """Products tracked and the time of the newest observation."""
    return R.freshness(M.last_seen(_history(spark, tables_dir)))


def trend_coverage(spark, tables_dir):
    """Distinct trend days and whether a trend can be drawn."""
    return R.trend_coverage(price_trend(spark, tables_dir))


def price_ladder(spark, tables_dir):
    """Latest full and zero prices per litre, largest packs first."""
    return R.price_ladder(latest_prices(spark, tables_dir))


def price_extents(spark, tables_dir):
    """Chart bounds from the trend and the price ladder."""
    history = _history(spark, tables_dir)
    return R.price_extents(M.price_trend(history), R.ladder_rows(M.latest_prices(history)))


def trend_series(spark, tables_dir):
    """Trend points grouped into one date-ordered series per label."""
    return R.trend_series(price_trend(spark, tables_dir))


def report_labels(spark, tables_dir):
    """Display labels for every format and trend series."""
    return R.report_labels(_stored(spark, tables_dir))


# ---------------------------------------------------------------- jobs that write

def marts_export(spark, tables_dir):
    """Writes the three marts as JSON record folders; records per mart."""
    out = work_dir(spark, "marts")
    counts = MS.export_marts(spark, _history(spark, tables_dir), out)
    return MS.counts_frame(spark, counts, "records")


def marts_load(spark, tables_dir):
    """Reads the exported marts back; rows per mart."""
    out = work_dir(spark, "marts")
    MS.export_marts(spark, _history(spark, tables_dir), out)
    loaded = MS.load_marts(spark, out)
    return MS.row_counts(loaded)


def report_refresh(spark, tables_dir):
    """Writes every dashboard report table from one read of the history."""
    out = work_dir(spark, "reports")
    return REPORTS.report_refresh(spark, _history(spark, tables_dir), out)


def history_rebuild(spark, tables_dir):
    """Rebuilds the stored history under the current name rules; the rows that remain, with their copies."""
    root = work_dir(spark, "rebuilt-history")
    RB.rebuild_history(spark, _stored(spark, tables_dir), root)
    return RB.read_rebuilt(spark, root).select(
        "scraped_at", "retailer", "product_id", "run_id", "title", "base_price", "sugar_class", "variant",
        "is_flavoured", "container", "pack", "pack_count", "total_litres", "unit_price", "copies")


def open_data_release(spark, tables_dir):
    """Writes the admitted observations as open data, with their source and without the retailers' texts."""
    path = work_dir(spark, "open-data")
    REL.open_data(_parsed(spark, tables_dir), TB.brands(spark, tables_dir), TB.retailers(spark, tables_dir), CAP).write.parquet(path)
    return spark.read.parquet(path)


def feed_to_history(spark, tables_dir):
    """Admits feed cards and stores them run by run; the rows stored."""
    store = work_dir(spark, "history")
    return DAILY.feed_to_history(
        spark, TB.card_feed(spark, tables_dir), TB.retailers(spark, tables_dir),
        TB.brands(spark, tables_dir), store, CAP)
