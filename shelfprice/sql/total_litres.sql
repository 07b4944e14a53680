-- total_litres
WITH {card_rules}
SELECT run_id, query_idx, card_pos, total_litres FROM enriched
