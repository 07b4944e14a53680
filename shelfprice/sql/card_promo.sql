-- card_promo
WITH {card_rules}
SELECT run_id, query_idx, card_pos, promo FROM enriched
