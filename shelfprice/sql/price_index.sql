-- price_index
-- History rows with scraped_at read as an ISO-8601 instant, kept as a UTC wall-clock timestamp.
WITH hist AS (
    SELECT * REPLACE (timezone('UTC', TRY_CAST(scraped_at AS TIMESTAMPTZ)) AS scraped_at)
    FROM price_history
), closes AS (
    SELECT retailer, product_id, d AS date, CAST(round(base_price * 100) AS BIGINT) AS c FROM (
        SELECT *, CAST(scraped_at AS DATE) AS d,
               row_number() OVER (PARTITION BY retailer, product_id, CAST(scraped_at AS DATE)
                                  ORDER BY scraped_at DESC NULLS LAST, run_id DESC NULLS LAST, base_price ASC NULLS FIRST, unit_price ASC NULLS FIRST, title ASC NULLS FIRST, clubcard_price_text ASC NULLS FIRST) AS rn
        FROM hist WHERE status = 'OK') WHERE rn = 1 AND d IS NOT NULL
), paired AS (
    SELECT retailer, date, c,
           lag(date) OVER (PARTITION BY retailer, product_id ORDER BY date) AS pd,
           lag(c) OVER (PARTITION BY retailer, product_id ORDER BY date) AS pc
    FROM closes
), days AS (
    SELECT retailer, date, count(*) AS products,
           lag(date) OVER (PARTITION BY retailer ORDER BY date) AS prev_date
    FROM paired GROUP BY retailer, date
), links AS (
    SELECT d.retailer, d.date, d.prev_date, d.products,
           count(p.c) AS matched, sum(p.pc) AS o, sum(p.c) AS n
    FROM days d LEFT JOIN paired p
      ON p.retailer IS NOT DISTINCT FROM d.retailer AND p.date = d.date AND p.pd = d.prev_date
     AND p.c > 0 AND p.pc > 0
    GROUP BY d.retailer, d.date, d.prev_date, d.products
)
SELECT retailer, date, prev_date, products, matched,
       CASE WHEN matched > 0 THEN CAST(n AS DOUBLE) / o END AS link,
       100 * exp(sum(ln(CASE WHEN matched > 0 THEN CAST(n AS DOUBLE) / o ELSE 1.0 END))
                 OVER (PARTITION BY retailer ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS price_index
FROM links
