-- promotion_price_check
WITH {history}, priced AS (
    SELECT * FROM dated WHERE base_price IS NOT NULL
), closes AS (
    SELECT *, lag(coalesce(clubcard_price_text, '')) OVER (PARTITION BY retailer, product_id ORDER BY day) AS before FROM (
        SELECT *, row_number() OVER (PARTITION BY retailer, product_id, day ORDER BY {newest_first}) AS rn
        FROM priced) WHERE rn = 1
), starts AS (
    SELECT retailer, product_id, day AS start_day, base_price AS price,
           (SELECT MIN(base_price) FROM priced p WHERE p.retailer = c.retailer AND p.product_id = c.product_id
                                                   AND c.day - p.day BETWEEN 1 AND 30) AS low_30d
    FROM closes c WHERE clubcard_price_text <> '' AND before = ''
), cents AS (
    SELECT *, CAST(round(price * 100) AS HUGEINT) AS p, CAST(round(low_30d * 100) AS HUGEINT) AS l FROM starts
)
SELECT retailer, product_id, start_day, price, low_30d, price > low_30d AS raised,
       CASE WHEN l <> 0 THEN (sign((p - l) * 1000) * ((2 * abs((p - l) * 1000) + (l)) // (2 * (l)))) / 10.0 END AS rise_pct
FROM cents
