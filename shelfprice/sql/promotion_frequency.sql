-- promotion_frequency
-- History rows with scraped_at read as an ISO-8601 instant, kept as a UTC wall-clock timestamp.
WITH hist AS (
    SELECT * REPLACE (timezone('UTC', TRY_CAST(scraped_at AS TIMESTAMPTZ)) AS scraped_at)
    FROM price_history
), days AS (
    SELECT retailer, product_id, CAST(scraped_at AS DATE) AS d,
           bool_or(COALESCE(length(clubcard_price_text) > 0, false)) AS promo
    FROM hist WHERE status = 'OK' GROUP BY ALL
)
SELECT retailer, product_id, COUNT(d) AS days_seen, COUNT(d) FILTER (WHERE promo) AS promo_days,
       COUNT(d) FILTER (WHERE promo) / NULLIF(COUNT(d), 0) AS share
FROM days GROUP BY ALL
