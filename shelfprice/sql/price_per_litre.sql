-- price_per_litre
WITH {card_rules}
SELECT run_id, query_idx, card_pos, unit_price FROM enriched
