-- first_seen_sku
WITH {card_rules}, eligible AS (
    SELECT * FROM enriched
    WHERE base_price IS NOT NULL
      AND (NOT EXISTS (SELECT 1 FROM brands)
           OR lower(COALESCE(brand_text, '')) IN (SELECT lower(brand) FROM brands))
)
SELECT run_id, sku, query_idx, card_pos, base_price FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, sku ORDER BY query_idx, card_pos) AS rn FROM eligible)
WHERE rn = 1
