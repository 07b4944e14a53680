-- card_sku
WITH {card_rules}
SELECT run_id, query_idx, card_pos, sku FROM enriched
