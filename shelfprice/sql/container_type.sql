-- container_type
WITH {card_rules}
SELECT run_id, query_idx, card_pos, container FROM enriched
