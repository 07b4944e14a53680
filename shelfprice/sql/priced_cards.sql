-- priced_cards
WITH {card_rules}
SELECT run_id, query_idx, card_pos, sku, base_price FROM enriched WHERE base_price IS NOT NULL
