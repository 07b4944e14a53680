-- price_change_events
-- History rows with scraped_at read as an ISO-8601 instant, kept as a UTC wall-clock timestamp.
WITH hist AS (
    SELECT * REPLACE (timezone('UTC', TRY_CAST(scraped_at AS TIMESTAMPTZ)) AS scraped_at)
    FROM price_history
), closes AS (
    SELECT retailer, product_id, d AS date, base_price FROM (
        SELECT *, CAST(scraped_at AS DATE) AS d,
               row_number() OVER (PARTITION BY retailer, product_id, CAST(scraped_at AS DATE)
                                  ORDER BY scraped_at DESC NULLS LAST, run_id DESC NULLS LAST, base_price ASC NULLS FIRST, unit_price ASC NULLS FIRST, title ASC NULLS FIRST, clubcard_price_text ASC NULLS FIRST) AS rn
        FROM hist WHERE status = 'OK') WHERE rn = 1
), paired AS (
    SELECT retailer, product_id, date, base_price AS new_price,
           lag(date) OVER (PARTITION BY retailer, product_id ORDER BY date) AS prev_date,
           lag(base_price) OVER (PARTITION BY retailer, product_id ORDER BY date) AS old_price
    FROM closes
), cents AS (
    SELECT *, CAST(round(old_price * 100) AS HUGEINT) AS o, CAST(round(new_price * 100) AS HUGEINT) AS n
    FROM paired WHERE prev_date IS NOT NULL AND new_price IS DISTINCT FROM old_price
)
SELECT retailer, product_id, date, prev_date, old_price, new_price, (n - o) / 100.0 AS change,
       CASE WHEN old_price <> 0 THEN (sign((n - o) * 1000) * ((2 * abs((n - o) * 1000) + (o)) // (2 * (o)))) / 10.0 END AS change_pct
FROM cents
