-- brand_filter
WITH {card_rules}
SELECT run_id, query_idx, card_pos, sku, brand_text AS brand FROM enriched
WHERE NOT EXISTS (SELECT 1 FROM brands)
   OR lower(COALESCE(brand_text, '')) IN (SELECT lower(brand) FROM brands)
