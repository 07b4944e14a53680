-- cross_retailer_comparison
-- History rows with scraped_at read as an ISO-8601 instant, kept as a UTC wall-clock timestamp.
WITH hist AS (
    SELECT * REPLACE (timezone('UTC', TRY_CAST(scraped_at AS TIMESTAMPTZ)) AS scraped_at)
    FROM price_history
), comparable AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY retailer, product_id ORDER BY scraped_at DESC NULLS LAST, run_id DESC NULLS LAST, base_price ASC NULLS FIRST, unit_price ASC NULLS FIRST, title ASC NULLS FIRST, clubcard_price_text ASC NULLS FIRST, sugar_class ASC NULLS FIRST, pack ASC NULLS FIRST, container ASC NULLS FIRST, pack_count ASC NULLS FIRST, currency ASC NULLS FIRST, market ASC NULLS FIRST, variant ASC NULLS FIRST, brand ASC NULLS FIRST, total_litres ASC NULLS FIRST, is_flavoured ASC NULLS FIRST, source_url ASC NULLS FIRST, unit_price_basis ASC NULLS FIRST, deposit ASC NULLS FIRST, sugar_g_per_serving ASC NULLS FIRST, status ASC NULLS FIRST) AS rn
        FROM hist WHERE status = 'OK' AND is_flavoured = false AND unit_price IS NOT NULL) WHERE rn = 1
), sums AS (
    SELECT retailer, pack, container, pack_count,
           SUM(CASE WHEN sugar_class = 'full' THEN CAST(round(unit_price * 100) AS HUGEINT) END) AS sf,
           COUNT(CASE WHEN sugar_class = 'full' THEN unit_price END) AS nf,
           SUM(CASE WHEN sugar_class = 'zero' THEN CAST(round(unit_price * 100) AS HUGEINT) END) AS sz,
           COUNT(CASE WHEN sugar_class = 'zero' THEN unit_price END) AS nz,
           COUNT(*) AS n_rows
    FROM comparable GROUP BY retailer, pack, container, pack_count
), cur AS (
    SELECT retailer,
           CASE WHEN min(currency) = max(currency) AND COUNT(currency) = COUNT(*) THEN min(currency) END AS currency
    FROM comparable GROUP BY retailer
)
SELECT s.retailer, s.pack, s.container, s.pack_count, c.currency, s.n_rows AS products,
       CASE WHEN nf > 0 THEN CAST(sf AS DOUBLE) / nf / 100 END AS full_mean,
       CASE WHEN nz > 0 THEN CAST(sz AS DOUBLE) / nz / 100 END AS zero_mean
FROM sums s LEFT JOIN cur c ON s.retailer = c.retailer
