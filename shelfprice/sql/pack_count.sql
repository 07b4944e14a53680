-- pack_count
WITH {card_rules}
SELECT run_id, query_idx, card_pos, pack_count FROM enriched
