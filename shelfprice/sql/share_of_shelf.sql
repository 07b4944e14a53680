-- share_of_shelf
WITH listings AS (
    SELECT retailer, query, run_id, query_idx, replace(testid, 'ProductCardWrapper-', '') AS sku,
           MIN(card_pos) AS pos,
           CAST(date_trunc('month', timezone('UTC', MIN(scraped_at))) AS DATE) AS month,
           arg_min(COALESCE(brand_text, ''), card_pos) AS text
    FROM card_feed GROUP BY ALL
), ranked AS (
    SELECT *, COALESCE(NULLIF(lower(regexp_replace(text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), ''), 'unknown') AS brand,
           row_number() OVER (PARTITION BY retailer, query, run_id, query_idx ORDER BY pos, sku) AS rank
    FROM listings
), pages AS (
    SELECT retailer, query, month, brand, run_id, query_idx, COUNT(*) AS n, MIN(rank) AS best FROM ranked GROUP BY ALL
)
SELECT retailer, query, month, brand, CAST(SUM(n) AS BIGINT) AS listings,
       SUM(n) / SUM(SUM(n)) OVER (PARTITION BY retailer, query, month) AS share,
       COUNT(*) AS pages, COUNT(*) FILTER (WHERE best = 1) AS top_pages, AVG(best) AS mean_best_rank
FROM pages GROUP BY retailer, query, month, brand
