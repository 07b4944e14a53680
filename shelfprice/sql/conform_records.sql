-- conform_records
SELECT scraped_at, retailer, market, currency, product_id, brand, variant, sugar_class, pack, container, title, base_price, unit_price, unit_price_basis, clubcard_price_text, deposit, sugar_g_per_serving, source_url, status, pack_count, total_litres, is_flavoured FROM price_history
