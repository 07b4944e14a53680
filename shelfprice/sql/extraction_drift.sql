-- extraction_drift
WITH {card_rules}, days AS (
    SELECT retailer, CAST(timezone('UTC', scraped_at) AS DATE) AS date, COUNT(*) AS cards,
           COUNT(*) FILTER (WHERE base_price IS NULL) AS price, COUNT(*) FILTER (WHERE COALESCE(brand_text, '') = '') AS brand,
           COUNT(*) FILTER (WHERE total_litres IS NULL) AS size, COUNT(*) FILTER (WHERE COALESCE(href, '') = '') AS link
    FROM enriched GROUP BY ALL
), fields AS (
    UNPIVOT days ON price, brand, size, link INTO NAME field VALUE missing
), usual AS (
    SELECT *, SUM(cards) OVER w AS uc, SUM(missing) OVER w AS um FROM fields
    WINDOW w AS (PARTITION BY retailer, field ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT retailer, date, field, cards, missing, missing / cards AS share, um / uc AS usual_share,
       10 * (missing * uc - um * cards) > cards * uc AS alarm
FROM usual
