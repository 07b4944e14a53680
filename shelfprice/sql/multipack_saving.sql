-- multipack_saving
WITH {history}, means AS (
    SELECT retailer, sugar_class, pack, container, pack_count,
           SUM(CAST(round(unit_price * 100) AS HUGEINT)) AS s, COUNT(*) AS n
    FROM comparable GROUP BY ALL
), pairs AS (
    SELECT m.*, o.s AS so, o.n AS no
    FROM means m JOIN means o ON o.pack_count = 1 AND m.pack_count > 1 AND o.retailer IS NOT DISTINCT FROM m.retailer
        AND o.sugar_class IS NOT DISTINCT FROM m.sugar_class AND o.pack IS NOT DISTINCT FROM m.pack
        AND o.container IS NOT DISTINCT FROM m.container
)
SELECT retailer, sugar_class, pack, container, pack_count,
       (sign(s) * ((2 * abs(s) + (n)) // (2 * (n)))) / 100.0 AS multi_per_litre,
       (sign(so) * ((2 * abs(so) + (no)) // (2 * (no)))) / 100.0 AS single_per_litre,
       CASE WHEN so <> 0 THEN (sign((so * n - s * no) * 1000) * ((2 * abs((so * n - s * no) * 1000) + (n * so)) // (2 * (n * so)))) / 10.0 END AS saving_pct
FROM pairs
