-- retailer_price_gap
-- History rows with scraped_at read as an ISO-8601 instant, kept as a UTC wall-clock timestamp.
WITH hist AS (
    SELECT * REPLACE (timezone('UTC', TRY_CAST(scraped_at AS TIMESTAMPTZ)) AS scraped_at)
    FROM price_history
), closes AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, CAST(scraped_at AS DATE) AS date,
               row_number() OVER (PARTITION BY retailer, product_id, CAST(scraped_at AS DATE) ORDER BY scraped_at DESC NULLS LAST, run_id DESC NULLS LAST, base_price ASC NULLS FIRST, unit_price ASC NULLS FIRST, title ASC NULLS FIRST, clubcard_price_text ASC NULLS FIRST, sugar_class ASC NULLS FIRST, pack ASC NULLS FIRST, container ASC NULLS FIRST, pack_count ASC NULLS FIRST, currency ASC NULLS FIRST) AS rn
        FROM hist WHERE status = 'OK' AND is_flavoured = false AND unit_price IS NOT NULL) WHERE rn = 1
), means AS (
    SELECT date, pack, container, pack_count, sugar_class, currency, retailer,
           CAST(sum(CAST(round(unit_price * 100) AS BIGINT)) AS HUGEINT) AS s, CAST(count(*) AS HUGEINT) AS n
    FROM closes WHERE date IS NOT NULL
    GROUP BY date, pack, container, pack_count, sugar_class, currency, retailer
), with_min AS (
    SELECT * EXCLUDE (m), m.s AS sm, m.n AS nm FROM (
        SELECT *, arg_min({'s': s, 'n': n}, s / n) OVER w AS m FROM means
        WINDOW w AS (PARTITION BY date, pack, container, pack_count, sugar_class, currency))
), diffs AS (
    SELECT *, s * nm - sm * n AS d FROM with_min
)
SELECT date, pack, container, pack_count, sugar_class, currency, retailer, CAST(n AS BIGINT) AS products,
       (sign(s) * ((2 * abs(s) + n) // (2 * n))) / 100.0 AS mean_per_litre,
       (sign(sm) * ((2 * abs(sm) + nm) // (2 * nm))) / 100.0 AS cheapest_per_litre,
       (sign(d) * ((2 * abs(d) + n * nm) // (2 * n * nm))) / 100.0 AS gap_per_litre,
       CASE WHEN sm > 0 THEN (sign(d) * ((2 * abs(d * 1000) + n * sm) // (2 * n * sm))) / 10.0 END AS gap_pct
FROM diffs
