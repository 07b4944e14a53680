"""Captured prices as open data: facts and structured attributes with their source, no text of the retailers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.admission import DEFAULT_CAP, eligible_cards, sku_cap
from ..operators.observations import CARD_PAYLOAD, observations
from ..operators.pages import ParsedPages

RELEASE_COLUMNS = ["run_id", "product_id", "scraped_at", "retailer", "market", "currency", "page_id", "query",
                   "source_domain", "source_url", "brand", "variant", "sugar_class", "pack", "container", "pack_count",
                   "total_litres", "base_price", "unit_price", "on_promotion"]


def open_data(parsed: ParsedPages, brands: DataFrame, retailers: DataFrame, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """One row per admitted observation, with the page and search term that admitted it.

    Links that start at the site's root get the page's scheme and domain.
    Titles, promotion texts and page bodies stay out.
    """
    source = ["page_id", "query", "page_url"]
    admitted = sku_cap(eligible_cards(parsed.cards(), brands), cap, payload=[*CARD_PAYLOAD, "page_id", "query"])
    rows = observations(admitted, retailers, keep=tuple(source))
    site = F.regexp_extract("page_url", "^(.*?://[^/]*)", 1)
    domain = F.when(F.col("page_url").contains("://"), F.lower(F.regexp_extract("page_url", "^.*?://([^/]*)", 1)))
    from_root = F.col("source_url").rlike("^/(?!/)") & domain.isNotNull() & (domain != "")
    return rows.withColumns({
        "source_domain": domain,
        "source_url": F.when(from_root, F.concat(site, "source_url")).otherwise(F.col("source_url")),
        "on_promotion": F.coalesce(F.length("clubcard_price_text") > 0, F.lit(False))}).select(*RELEASE_COLUMNS)
