-- price_extents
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
), ladder AS (
    SELECT retailer, product_id,
           CAST(row_number() OVER (ORDER BY COALESCE(total_litres, 0) DESC, sugar_class ASC NULLS FIRST,
                unit_price ASC NULLS LAST, retailer, product_id) AS INTEGER) AS pos,
           (variant || ' ' || (CASE WHEN pack_count > 1 THEN CAST(pack_count AS VARCHAR) || '×' WHEN pack_count IS NOT NULL THEN '' END) || pack) AS label,
           sugar_class, total_litres, unit_price
    FROM latest
    WHERE (is_flavoured IS NULL OR NOT is_flavoured) AND unit_price IS NOT NULL
      AND sugar_class IN ('full', 'zero')
), trend AS (
    SELECT CAST(scraped_at AS DATE) AS date, variant, pack, pack_count,
           CAST(SUM(CAST(round(base_price * 100) AS HUGEINT)) AS DOUBLE) / COUNT(base_price) / 100 AS base_price,
           CAST(SUM(CAST(round(unit_price * 100) AS HUGEINT)) AS DOUBLE) / COUNT(unit_price) / 100 AS price_per_litre
    FROM hist WHERE status = 'OK' AND is_flavoured = false
    GROUP BY ALL
)
SELECT (SELECT min(date) FROM trend) AS first_date, (SELECT max(date) FROM trend) AS last_date,
       (SELECT min(base_price) FROM trend) AS min_base_price, (SELECT max(base_price) FROM trend) AS max_base_price,
       (SELECT max(unit_price) FROM ladder) AS max_unit_price
