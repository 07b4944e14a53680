"""Fixed schemas of the inputs and of the observation fact table."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, B, TS = (T.StringType(), T.DoubleType(), T.IntegerType(),
                     T.LongType(), T.BooleanType(), T.TimestampType())


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 22 observation columns in their stored order, with their stored types.
# scraped_at is stored as ISO-8601 text by older writers.
OBSERVATION_FIELDS: list[tuple[str, T.DataType]] = [
    ("scraped_at", S), ("retailer", S), ("market", S), ("currency", S),
    ("product_id", S), ("brand", S), ("variant", S), ("sugar_class", S),
    ("pack", S), ("container", S), ("title", S), ("base_price", D),
    ("unit_price", D), ("unit_price_basis", S), ("clubcard_price_text", S),
    ("deposit", D), ("sugar_g_per_serving", D), ("source_url", S),
    ("status", S), ("pack_count", I), ("total_litres", D), ("is_flavoured", B),
]
OBSERVATION_COLUMNS = [n for n, _ in OBSERVATION_FIELDS]
OBSERVATION_SCHEMA = struct(*OBSERVATION_FIELDS)

# The stored history table as the capture job writes it: the observation
# columns plus the run that produced each row.
PRICE_HISTORY_SCHEMA = struct(*OBSERVATION_FIELDS, ("run_id", L))

# History with a real timestamp, as the library's own store keeps it.
TYPED_HISTORY_FIELDS = [("scraped_at", TS)] + OBSERVATION_FIELDS[1:] + [("run_id", L)]
TYPED_HISTORY_SCHEMA = struct(*TYPED_HISTORY_FIELDS)
TYPED_HISTORY_COLUMNS = [n for n, _ in TYPED_HISTORY_FIELDS]

RETAILERS_SCHEMA = struct(("retailer", S), ("name", S), ("rsid", S),
                          ("search_url", S), ("currency", S), ("market", S))
SEARCH_TERMS_SCHEMA = struct(("query_idx", I), ("query", S))
BRANDS_SCHEMA = struct(("brand", S))

CAPTURED_PAGES_SCHEMA = struct(
    ("page_id", L), ("retailer", S), ("run_id", L), ("query_idx", I), ("query", S),
    ("page_url", S), ("scraped_at", TS), ("http_status", I), ("error_type", S),
    ("html", S))

CARD_FEED_SCHEMA = struct(
    ("retailer", S), ("run_id", L), ("query_idx", I), ("query", S), ("page_url", S),
    ("scraped_at", TS), ("card_pos", I), ("testid", S), ("brand_text", S),
    ("title_text", S), ("badge_title", S), ("badge_text", S), ("href", S))

TABLE_SCHEMAS = {
    "retailers": RETAILERS_SCHEMA,
    "search_terms": SEARCH_TERMS_SCHEMA,
    "brands": BRANDS_SCHEMA,
    "captured_pages": CAPTURED_PAGES_SCHEMA,
    "card_feed": CARD_FEED_SCHEMA,
    "price_history": PRICE_HISTORY_SCHEMA,
}
