-- page_load
WITH checked AS (
    SELECT p.*, r.retailer AS known_retailer, t.query_idx AS known_idx, t.query AS term,
           min(p.page_id) OVER (PARTITION BY p.run_id, p.query_idx, p.html) AS first_id
    FROM captured_pages p
    LEFT JOIN retailers r ON p.retailer = r.retailer
    LEFT JOIN search_terms t ON p.query_idx = t.query_idx
)
SELECT page_id, retailer, run_id, query_idx, scraped_at, http_status,
       CASE WHEN known_retailer IS NULL THEN 'unknown_retailer'
            WHEN known_idx IS NULL OR query IS DISTINCT FROM term THEN 'unknown_query'
            WHEN page_id > first_id THEN 'repeat'
            WHEN http_status = 200 AND html IS NULL THEN 'no_body'
            WHEN http_status IS NULL OR http_status <> 200 THEN 'failed'
            ELSE 'ok' END AS verdict
FROM checked
