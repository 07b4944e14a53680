-- promotion_calendar
-- History rows with scraped_at read as an ISO-8601 instant, kept as a UTC wall-clock timestamp.
WITH hist AS (
    SELECT * REPLACE (timezone('UTC', TRY_CAST(scraped_at AS TIMESTAMPTZ)) AS scraped_at)
    FROM price_history
), closes AS (
    SELECT retailer, product_id, d AS date,
           CASE WHEN length(clubcard_price_text) > 0 THEN clubcard_price_text END AS promo FROM (
        SELECT *, CAST(scraped_at AS DATE) AS d,
               row_number() OVER (PARTITION BY retailer, product_id, CAST(scraped_at AS DATE)
                                  ORDER BY scraped_at DESC NULLS LAST, run_id DESC NULLS LAST, base_price ASC NULLS FIRST, unit_price ASC NULLS FIRST, title ASC NULLS FIRST, clubcard_price_text ASC NULLS FIRST) AS rn
        FROM hist WHERE status = 'OK') WHERE rn = 1
), marked AS (
    SELECT *, CASE WHEN promo IS NOT DISTINCT FROM lag(promo) OVER (PARTITION BY retailer, product_id ORDER BY date)
                   THEN 0 ELSE 1 END AS new_stretch
    FROM closes
), numbered AS (
    SELECT *, sum(new_stretch) OVER (PARTITION BY retailer, product_id ORDER BY date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stretch
    FROM marked
)
SELECT retailer, product_id, promo AS promotion, min(date) AS first_day, max(date) AS last_day,
       COUNT(*) AS days
FROM numbered WHERE promo IS NOT NULL
GROUP BY retailer, product_id, stretch, promo
