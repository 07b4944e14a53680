-- price_followers
WITH {history}, closes AS (
    SELECT retailer, product_id, day, base_price FROM (
        SELECT *, row_number() OVER (PARTITION BY retailer, product_id, day ORDER BY {newest_first}) AS rn
        FROM dated WHERE base_price IS NOT NULL) WHERE rn = 1
), moves AS (
    SELECT * FROM (
        SELECT retailer, product_id, day,
               sign(base_price - lag(base_price) OVER (PARTITION BY retailer, product_id ORDER BY day)) AS way
        FROM closes) WHERE way <> 0
)
SELECT m.retailer AS leader, s.retailer AS follower, COUNT(*) AS moves,
       COUNT(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM moves f WHERE f.retailer = s.retailer AND f.product_id = m.product_id AND f.way = m.way
                                   AND f.day - m.day BETWEEN 1 AND 7)) AS followed,
       followed / moves AS share
FROM moves m JOIN (SELECT DISTINCT retailer, product_id FROM closes) s
  ON s.product_id = m.product_id AND s.retailer <> m.retailer
GROUP BY ALL
