scraped_at DESC NULLS LAST, run_id DESC NULLS LAST, base_price ASC NULLS FIRST, unit_price ASC NULLS FIRST, title ASC NULLS FIRST, clubcard_price_text ASC NULLS FIRST, sugar_class ASC NULLS FIRST, pack ASC NULLS FIRST, container ASC NULLS FIRST, pack_count ASC NULLS FIRST
