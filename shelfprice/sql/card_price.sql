-- card_price
WITH {card_rules}
SELECT run_id, query_idx, card_pos, base_price FROM enriched
