-- sugar_class
WITH {card_rules}
SELECT run_id, query_idx, card_pos, sugar_class FROM enriched
