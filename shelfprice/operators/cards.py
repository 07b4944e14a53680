"""Card cleaning and enrichment: raw card fields to typed, classified cards.

Both steps are narrow (no shuffle) and use only native column expressions.
Enrichment reads the cleaned ``name``, ``pack`` and ``base_price``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import names as N

CARD_KEYS = ["run_id", "query_idx", "card_pos"]

CLEAN_COLUMNS = ["retailer", "run_id", "query_idx", "card_pos", "scraped_at", "sku", "brand",
                 "name", "pack", "base_price", "promo", "url"]

ENRICHED_COLUMNS = ["sugar_class", "variant", "is_flavoured", "container", "pack_count",
                    "unit_litres", "total_litres", "unit_price"]


def clean_cards(raw: DataFrame) -> DataFrame:
    """Raw card rows (``testid``, ``brand_text``, ``title_text``, badge, ``href``) to typed cards.

    Keeps every input column and adds sku, brand, name, pack, base_price,
    promo and url.  No row is dropped or merged.
    """
    name = N.card_name(F.col("title_text"))
    return (raw
            .withColumn("sku", N.card_sku(F.col("testid")))
            .withColumn("brand", F.col("brand_text"))
            .withColumn("name", name)
            .withColumn("pack", N.card_pack(F.col("name")))
            .withColumn("base_price", N.card_price(F.col("title_text")))
            .withColumn("promo", N.card_promo(F.col("badge_title"), F.col("badge_text")))
            .withColumn("url", F.col("href")))


def enrich(cards: DataFrame) -> DataFrame:
    """Add class, variant, flavour flag, container, count, litres and price per litre."""
    name, pack = F.col("name"), F.col("pack")
    return (cards
            .withColumn("sugar_class", N.sugar_class(name))
            .withColumn("variant", N.product_variant(name))
            .withColumn("is_flavoured", N.is_flavoured(name))
            .withColumn("container", N.container_type(name, pack))
            .withColumn("pack_count", N.pack_count(name))
            .withColumn("unit_litres", N.unit_litres(name))
            .withColumn("total_litres", N.total_litres(F.col("unit_litres"), F.col("pack_count")))
            .withColumn("unit_price", N.price_per_litre(F.col("base_price"), F.col("total_litres"))))


def distinct_cards(raw: DataFrame) -> DataFrame:
    """One row per (run_id, query_idx, card_pos); repeated deliveries of a card are copies."""
    return raw.dropDuplicates(CARD_KEYS)
