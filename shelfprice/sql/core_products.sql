-- core_products
SELECT scraped_at, retailer, product_id, variant, sugar_class, pack, container, pack_count,
       base_price, unit_price, run_id, unit_price IS NOT NULL AS spread_ready
FROM price_history WHERE status = 'OK' AND is_flavoured = false
