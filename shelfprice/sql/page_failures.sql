-- page_failures
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, query_idx, http_status, error_type, html ORDER BY page_id) AS rn
        FROM captured_pages) WHERE rn = 1
), failed AS (
    SELECT *, CASE WHEN http_status IS NULL THEN 'PARSE_ERROR:' || COALESCE(error_type, 'Unknown')
                   WHEN http_status <> 200 THEN 'HTTP_' || CAST(http_status AS VARCHAR)
                   WHEN html IS NULL THEN 'PARSE_ERROR:EmptyBody' END AS status
    FROM kept
)
SELECT f.page_id, f.run_id, f.scraped_at, f.retailer, r.market, r.currency,
       'query:' || f.query AS product_id, '-' AS brand, '-' AS variant, '-' AS sugar_class, '-' AS pack,
       '-' AS container, CAST(NULL AS VARCHAR) AS title, CAST(NULL AS DOUBLE) AS base_price,
       CAST(NULL AS DOUBLE) AS unit_price, f.page_url AS source_url, f.status, 1 AS pack_count,
       CAST(NULL AS DOUBLE) AS total_litres, false AS is_flavoured
FROM failed f LEFT JOIN retailers r ON f.retailer = r.retailer
WHERE f.status IS NOT NULL
