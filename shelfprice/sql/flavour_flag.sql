-- flavour_flag
WITH {card_rules}
SELECT run_id, query_idx, card_pos, is_flavoured FROM enriched
