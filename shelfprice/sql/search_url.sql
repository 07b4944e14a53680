-- search_url
SELECT r.retailer, t.query_idx,
       replace(replace(r.search_url, '{rsid}', r.rsid), '{query}', replace(t.query, ' ', '%20')) AS url
FROM retailers r CROSS JOIN search_terms t
