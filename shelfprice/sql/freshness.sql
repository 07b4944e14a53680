-- freshness
-- History rows with scraped_at read as an ISO-8601 instant, kept as a UTC wall-clock timestamp.
WITH hist AS (
    SELECT * REPLACE (timezone('UTC', TRY_CAST(scraped_at AS TIMESTAMPTZ)) AS scraped_at)
    FROM price_history
), latest_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY retailer, product_id ORDER BY scraped_at DESC NULLS LAST, run_id DESC NULLS LAST, base_price ASC NULLS FIRST, unit_price ASC NULLS FIRST, title ASC NULLS FIRST, clubcard_price_text ASC NULLS FIRST, sugar_class ASC NULLS FIRST, pack ASC NULLS FIRST, container ASC NULLS FIRST, pack_count ASC NULLS FIRST, currency ASC NULLS FIRST, market ASC NULLS FIRST, variant ASC NULLS FIRST, brand ASC NULLS FIRST, total_litres ASC NULLS FIRST, is_flavoured ASC NULLS FIRST, source_url ASC NULLS FIRST, unit_price_basis ASC NULLS FIRST, deposit ASC NULLS FIRST, sugar_g_per_serving ASC NULLS FIRST, status ASC NULLS FIRST) AS rn
        FROM hist WHERE status = 'OK') WHERE rn = 1
), latest AS (
    SELECT retailer, product_id, brand, variant, pack, pack_count, container, sugar_class, base_price,
           unit_price, total_litres, is_flavoured, clubcard_price_text, scraped_at
    FROM latest_rows
)
SELECT COUNT(*) AS sku_count, max(scraped_at) AS last_observed, CAST(max(scraped_at) AS DATE) AS last_date FROM latest
