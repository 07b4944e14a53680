-- card_pack
WITH {card_rules}
SELECT run_id, query_idx, card_pos, pack FROM enriched
