-- Card rules: SKU, name, price, promotion, pack, then the product-name rules.
-- White space is any Unicode white-space character: [\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]
base AS (
    SELECT retailer, run_id, query_idx, card_pos, scraped_at, page_url, brand_text, href,
           replace(testid, 'ProductCardWrapper-', '') AS sku,
           CASE WHEN strpos(title_text, ',') > 0
                THEN regexp_replace(split_part(title_text, ',', 1), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
                ELSE title_text END AS name,
           TRY_CAST(NULLIF(regexp_extract(title_text, '€[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]?([0-9]+\.[0-9]{2})', 1), '') AS DOUBLE) AS base_price,
           COALESCE(NULLIF(badge_title, ''), badge_text) AS promo
    FROM card_feed
), cards AS (
    SELECT *, NULLIF(regexp_replace(regexp_extract(name, '\(([^)]+)\)', 1), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS pack
    FROM base
), named AS (
    SELECT *, lower(name) AS lname,
           CASE WHEN regexp_matches(name, '(?i)twin[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*pack') THEN 2
                ELSE COALESCE(TRY_CAST(NULLIF(regexp_extract(name, '(?i)([0-9]+)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*pack', 1), '') AS INTEGER), 1)
           END AS pack_count,
           TRY_CAST(NULLIF(regexp_extract(name, '(?i)([0-9.]+)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(ml|l)\b', 1), '') AS DOUBLE) AS size_num,
           lower(regexp_extract(name, '(?i)([0-9.]+)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(ml|l)\b', 2)) AS size_unit
    FROM cards
), sized AS (
    SELECT *,
           CASE WHEN size_unit = 'ml' THEN size_num / 1000 ELSE size_num END AS unit_litres,
           CASE WHEN contains(lname, 'zero') OR contains(lname, 'no sugar') THEN 'zero'
                WHEN contains(lname, 'diet') OR contains(lname, 'light') THEN 'diet'
                ELSE 'full' END AS sugar_class,
           CASE WHEN contains(lname, 'cherry') THEN 'Cherry'
                WHEN contains(lname, 'vanilla') THEN 'Vanilla'
                WHEN contains(lname, 'zero') THEN 'Zero Sugar'
                WHEN contains(lname, 'diet') THEN 'Diet Coke'
                ELSE 'Original' END AS variant,
           contains(lname, 'cherry') OR contains(lname, 'vanilla') AS is_flavoured,
           CASE WHEN contains(lower(name || ' ' || COALESCE(pack, '')), 'can') THEN 'Can'
                WHEN contains(lower(name || ' ' || COALESCE(pack, '')), 'glass') THEN 'Glass'
                ELSE 'PET' END AS container
    FROM named
), totals AS (
    SELECT *,
           CASE WHEN unit_litres IS NOT NULL AND unit_litres <> 0
                THEN CAST(printf('%.4f', unit_litres * pack_count) AS DOUBLE) END AS total_litres
    FROM sized
), enriched AS (
    SELECT *,
           CASE WHEN base_price IS NOT NULL AND base_price <> 0 AND total_litres IS NOT NULL AND total_litres <> 0
                THEN CAST(printf('%.2f', base_price / total_litres) AS DOUBLE) END AS unit_price
    FROM totals
)
