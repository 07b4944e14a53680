-- attach_retailer
SELECT c.run_id, c.query_idx, c.card_pos, c.retailer, r.market, r.currency
FROM card_feed c LEFT JOIN retailers r ON c.retailer = r.retailer
