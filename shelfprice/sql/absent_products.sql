-- absent_products
WITH {history}, last_seen AS (
    SELECT retailer, product_id, MAX(day) AS last_day FROM dated GROUP BY ALL
), gone AS (
    SELECT *, (SELECT COUNT(DISTINCT day) FROM dated d WHERE d.retailer = l.retailer AND d.day > l.last_day) AS missed_days
    FROM last_seen l
), formats AS (
    SELECT pack, container, pack_count FROM comparable GROUP BY ALL
    HAVING COUNT(*) FILTER (WHERE sugar_class = 'full') > 0 AND COUNT(*) FILTER (WHERE sugar_class = 'zero') > 0
)
SELECT g.retailer, g.product_id, last_day, missed_days, c.pack, c.container, c.pack_count,
       COALESCE(c.sugar_class IN ('full', 'zero') AND EXISTS (
           SELECT 1 FROM formats f WHERE f.pack IS NOT DISTINCT FROM c.pack AND f.container IS NOT DISTINCT FROM c.container
                                     AND f.pack_count IS NOT DISTINCT FROM c.pack_count), false) AS in_spread
FROM gone g LEFT JOIN comparable c ON c.retailer = g.retailer AND c.product_id = g.product_id
WHERE missed_days >= 7
