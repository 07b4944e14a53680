-- enrich_products
WITH {card_rules}
SELECT run_id, query_idx, card_pos, sku, name, pack, base_price, sugar_class, variant, is_flavoured, container, pack_count, total_litres, unit_price FROM enriched
