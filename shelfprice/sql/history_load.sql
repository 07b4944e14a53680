-- history_load
-- History rows with scraped_at read as an ISO-8601 instant, kept as a UTC wall-clock timestamp.
WITH hist AS (
    SELECT * REPLACE (timezone('UTC', TRY_CAST(scraped_at AS TIMESTAMPTZ)) AS scraped_at)
    FROM price_history
)
SELECT scraped_at, CAST(scraped_at AS DATE) AS obs_date, retailer, market, currency, product_id, brand, variant, sugar_class, pack, container, title, base_price, unit_price, unit_price_basis, clubcard_price_text, deposit, sugar_g_per_serving, source_url, status, pack_count, total_litres, is_flavoured, run_id FROM hist
