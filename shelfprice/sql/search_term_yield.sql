-- search_term_yield
WITH {card_rules}, flagged AS (
    SELECT e.*, t.query, e.base_price IS NOT NULL AND (
        lower(COALESCE(brand_text, '')) IN (SELECT lower(brand) FROM brands) OR NOT EXISTS (SELECT 1 FROM brands)) AS eligible
    FROM enriched e JOIN (SELECT DISTINCT run_id AS r, query_idx AS q, query FROM card_feed) t
      ON t.r = e.run_id AND t.q = e.query_idx
), terms AS (
    SELECT retailer, query, COUNT(DISTINCT run_id) AS runs FROM flagged GROUP BY ALL
), finds AS (
    SELECT DISTINCT retailer, query, run_id, sku FROM flagged WHERE eligible
), found AS (
    SELECT retailer, query, COUNT(*) AS finds,
           COUNT(*) FILTER (WHERE NOT EXISTS (
               SELECT 1 FROM finds y WHERE y.run_id = x.run_id AND y.sku = x.sku AND y.query <> x.query)) AS only_here
    FROM finds x GROUP BY ALL
)
SELECT t.retailer, t.query, t.runs, COALESCE(f.finds, 0) AS finds, COALESCE(f.only_here, 0) AS only_here,
       f.only_here / f.finds AS only_share
FROM terms t LEFT JOIN found f ON f.retailer = t.retailer AND f.query = t.query
