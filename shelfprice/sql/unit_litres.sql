-- unit_litres
WITH {card_rules}
SELECT run_id, query_idx, card_pos, unit_litres FROM enriched
