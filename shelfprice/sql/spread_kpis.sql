-- spread_kpis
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
), comparable AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY retailer, product_id ORDER BY scraped_at DESC NULLS LAST, run_id DESC NULLS LAST, base_price ASC NULLS FIRST, unit_price ASC NULLS FIRST, title ASC NULLS FIRST, clubcard_price_text ASC NULLS FIRST, sugar_class ASC NULLS FIRST, pack ASC NULLS FIRST, container ASC NULLS FIRST, pack_count ASC NULLS FIRST, currency ASC NULLS FIRST, market ASC NULLS FIRST, variant ASC NULLS FIRST, brand ASC NULLS FIRST, total_litres ASC NULLS FIRST, is_flavoured ASC NULLS FIRST, source_url ASC NULLS FIRST, unit_price_basis ASC NULLS FIRST, deposit ASC NULLS FIRST, sugar_g_per_serving ASC NULLS FIRST, status ASC NULLS FIRST) AS rn
        FROM hist WHERE status = 'OK' AND is_flavoured = false AND unit_price IS NOT NULL) WHERE rn = 1
), sums AS (
    SELECT pack, container, pack_count,
           SUM(CASE WHEN sugar_class = 'full' THEN CAST(round(unit_price * 100) AS HUGEINT) END) AS sf,
           COUNT(CASE WHEN sugar_class = 'full' THEN unit_price END) AS nf,
           SUM(CASE WHEN sugar_class = 'zero' THEN CAST(round(unit_price * 100) AS HUGEINT) END) AS sz,
           COUNT(CASE WHEN sugar_class = 'zero' THEN unit_price END) AS nz,
           COUNT(*) AS n_rows
    FROM comparable GROUP BY pack, container, pack_count
), spread AS (
SELECT pack, container, pack_count,
       (sign(sf) * ((2 * abs(sf) + (nf)) // (2 * (nf)))) / 100.0 AS full_per_litre,
       (sign(sz) * ((2 * abs(sz) + (nz)) // (2 * (nz)))) / 100.0 AS zero_per_litre,
       (sign((sf * nz - sz * nf)) * ((2 * abs((sf * nz - sz * nf)) + (nf * nz)) // (2 * (nf * nz)))) / 100.0 AS spread_per_litre,
       CASE WHEN sz <> 0 THEN (sign((sf * nz - sz * nf) * 1000) * ((2 * abs((sf * nz - sz * nf) * 1000) + (nf * sz)) // (2 * (nf * sz)))) / 10.0 END AS spread_pct
FROM sums WHERE nf > 0 AND nz > 0
), pos AS (
    SELECT SUM(CAST(round(spread_pct * 10) AS HUGEINT)) AS s, COUNT(*) AS n FROM spread WHERE spread_pct > 0
)
SELECT (SELECT COUNT(*) FROM latest) AS sku_count,
       CASE WHEN n > 0 THEN (sign(s) * ((2 * abs(s) + (n)) // (2 * (n)))) / 10.0 END AS avg_positive_spread,
       (SELECT max(spread_pct) FROM spread) AS max_spread,
       (SELECT COUNT(*) FROM spread) AS format_count
FROM pos
