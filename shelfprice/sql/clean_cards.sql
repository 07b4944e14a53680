-- clean_cards
WITH {card_rules}
SELECT retailer, run_id, query_idx, card_pos, scraped_at, sku, brand_text AS brand, name, pack, base_price, promo, href AS url FROM enriched
