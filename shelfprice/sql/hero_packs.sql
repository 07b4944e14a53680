-- hero_packs
WITH {history}, closes AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY retailer, product_id, day ORDER BY {newest_first}, brand ASC NULLS FIRST) AS rn
        FROM dated WHERE is_flavoured = false AND unit_price IS NOT NULL AND brand NOT IN ('', 'Unknown')) WHERE rn = 1
), days AS (
    SELECT retailer, lower(brand) AS brand, pack, container, pack_count, day,
           MIN(unit_price) FILTER (WHERE sugar_class = 'full') = MIN(unit_price) FILTER (WHERE sugar_class = 'zero') AS matched
    FROM closes GROUP BY ALL
), counted AS (
    SELECT *, COUNT(*) FILTER (WHERE NOT matched) OVER (
        PARTITION BY retailer, brand, pack, container, pack_count ORDER BY day ROWS UNBOUNDED PRECEDING) AS misses
    FROM days WHERE matched IS NOT NULL
), runs AS (
    SELECT retailer, brand, pack, container, pack_count, misses, COUNT(*) FILTER (WHERE matched) AS n FROM counted GROUP BY ALL
), longest AS (
    SELECT retailer, brand, pack, container, pack_count, MAX(n) AS n FROM runs GROUP BY ALL
)
SELECT c.retailer, c.brand, c.pack, c.container, c.pack_count, COUNT(*) AS days,
       COUNT(*) FILTER (WHERE matched) AS matched_days, COUNT(*) FILTER (WHERE matched) / COUNT(*) AS share,
       ANY_VALUE(l.n) AS longest_match, arg_max(matched, day) AS matched_now
FROM counted c JOIN longest l ON l.retailer = c.retailer AND l.brand = c.brand AND l.pack IS NOT DISTINCT FROM c.pack
    AND l.container IS NOT DISTINCT FROM c.container AND l.pack_count IS NOT DISTINCT FROM c.pack_count
GROUP BY c.retailer, c.brand, c.pack, c.container, c.pack_count
