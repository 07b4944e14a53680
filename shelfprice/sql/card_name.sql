-- card_name
WITH {card_rules}
SELECT run_id, query_idx, card_pos, name FROM enriched
