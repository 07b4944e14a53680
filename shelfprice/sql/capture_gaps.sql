-- capture_gaps
WITH dated AS (
    SELECT *, CAST(timezone('UTC', scraped_at) AS DATE) AS date,
           CASE WHEN http_status IS NULL THEN 'PARSE_ERROR:' || COALESCE(error_type, 'Unknown')
                WHEN http_status <> 200 THEN 'HTTP_' || CAST(http_status AS VARCHAR)
                WHEN html IS NULL THEN 'PARSE_ERROR:EmptyBody' END AS status
    FROM captured_pages
), stats AS (
    SELECT retailer, date, query_idx, COUNT(*) AS attempts,
           COUNT(*) FILTER (WHERE http_status = 200 AND html IS NOT NULL) AS ok,
           arg_max(status, (scraped_at, page_id)) AS last_status
    FROM dated GROUP BY ALL
), expected AS (
    SELECT DISTINCT d.retailer, d.date, t.query_idx, t.query
    FROM dated d CROSS JOIN search_terms t
)
SELECT e.retailer, e.date, e.query_idx, e.query, COALESCE(s.attempts, 0) AS attempts, s.last_status
FROM expected e LEFT JOIN stats s
  ON e.retailer IS NOT DISTINCT FROM s.retailer AND e.date IS NOT DISTINCT FROM s.date
 AND e.query_idx = s.query_idx
WHERE COALESCE(s.ok, 0) = 0
