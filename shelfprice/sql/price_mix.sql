-- price_mix
WITH {history}, closes AS (
    SELECT retailer, product_id, month, CAST(round(unit_price * 100) AS HUGEINT) AS c FROM (
        SELECT *, CAST(date_trunc('month', day) AS DATE) AS month,
               row_number() OVER (PARTITION BY retailer, product_id, date_trunc('month', day) ORDER BY {newest_first}) AS rn
        FROM dated WHERE is_flavoured = false AND unit_price IS NOT NULL) WHERE rn = 1
), months AS (
    SELECT retailer, month, SUM(c) AS s, COUNT(*) AS n,
           lag(month) OVER (PARTITION BY retailer ORDER BY month) AS previous_month,
           lag(SUM(c)) OVER (PARTITION BY retailer ORDER BY month) AS so, lag(COUNT(*)) OVER (PARTITION BY retailer ORDER BY month) AS m
    FROM closes GROUP BY retailer, month
), paired AS (
    SELECT t.*, (SELECT COUNT(*) FROM closes a JOIN closes b ON a.retailer = b.retailer AND a.product_id = b.product_id
                 WHERE a.retailer = t.retailer AND a.month = t.month AND b.month = t.previous_month) AS kept,
           (SELECT SUM(a.c - b.c) FROM closes a JOIN closes b ON a.retailer = b.retailer AND a.product_id = b.product_id
            WHERE a.retailer = t.retailer AND a.month = t.month AND b.month = t.previous_month) AS move
    FROM months t WHERE previous_month IS NOT NULL
)
SELECT retailer, month, previous_month, kept,
       (sign(s * 100) * ((2 * abs(s * 100) + (n)) // (2 * (n)))) / 10000.0 AS mean_price,
       (sign((s * m - so * n) * 100) * ((2 * abs((s * m - so * n) * 100) + (n * m)) // (2 * (n * m)))) / 10000.0 AS change,
       CASE WHEN kept > 0 THEN (sign(move * 100) * ((2 * abs(move * 100) + (kept)) // (2 * (kept)))) / 10000.0 END AS price_effect,
       CASE WHEN kept > 0 THEN (sign(((s * m - so * n) * kept - move * n * m) * 100) * ((2 * abs(((s * m - so * n) * kept - move * n * m) * 100) + (n * m * kept)) // (2 * (n * m * kept)))) / 10000.0 END AS mix_effect
FROM paired
