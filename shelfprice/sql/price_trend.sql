-- price_trend
-- History rows with scraped_at read as an ISO-8601 instant, kept as a UTC wall-clock timestamp.
WITH hist AS (
    SELECT * REPLACE (timezone('UTC', TRY_CAST(scraped_at AS TIMESTAMPTZ)) AS scraped_at)
    FROM price_history
), trend AS (
    SELECT CAST(scraped_at AS DATE) AS date, variant, pack, pack_count,
           CAST(SUM(CAST(round(base_price * 100) AS HUGEINT)) AS DOUBLE) / COUNT(base_price) / 100 AS base_price,
           CAST(SUM(CAST(round(unit_price * 100) AS HUGEINT)) AS DOUBLE) / COUNT(unit_price) / 100 AS price_per_litre
    FROM hist WHERE status = 'OK' AND is_flavoured = false
    GROUP BY ALL
)
SELECT * FROM trend
