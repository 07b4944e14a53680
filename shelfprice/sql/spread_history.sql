-- spread_history
WITH {history}, priced AS (
    SELECT * FROM dated WHERE is_flavoured = false AND unit_price IS NOT NULL
), standing AS (
    SELECT * FROM (
        SELECT d.date, p.*, row_number() OVER (PARTITION BY d.date, retailer, product_id ORDER BY {newest_first}) AS rn
        FROM (SELECT DISTINCT day AS date FROM priced) d JOIN priced p ON p.day <= d.date) WHERE rn = 1
), sums AS (
    SELECT date, pack, container, pack_count,
           SUM(CASE WHEN sugar_class = 'full' THEN CAST(round(unit_price * 100) AS HUGEINT) END) AS sf,
           COUNT(CASE WHEN sugar_class = 'full' THEN unit_price END) AS nf,
           SUM(CASE WHEN sugar_class = 'zero' THEN CAST(round(unit_price * 100) AS HUGEINT) END) AS sz,
           COUNT(CASE WHEN sugar_class = 'zero' THEN unit_price END) AS nz
    FROM standing GROUP BY ALL
)
SELECT date, pack, container, pack_count,
       (sign(sf) * ((2 * abs(sf) + (nf)) // (2 * (nf)))) / 100.0 AS full_per_litre,
       (sign(sz) * ((2 * abs(sz) + (nz)) // (2 * (nz)))) / 100.0 AS zero_per_litre,
       (sign((sf * nz - sz * nf)) * ((2 * abs((sf * nz - sz * nf)) + (nf * nz)) // (2 * (nf * nz)))) / 100.0 AS spread_per_litre,
       CASE WHEN sz <> 0 THEN (sign((sf * nz - sz * nf) * 1000) * ((2 * abs((sf * nz - sz * nf) * 1000) + (nf * sz)) // (2 * (nf * sz)))) / 10.0 END AS spread_pct
FROM sums WHERE nf > 0 AND nz > 0
