-- product_variant
WITH {card_rules}
SELECT run_id, query_idx, card_pos, variant FROM enriched
