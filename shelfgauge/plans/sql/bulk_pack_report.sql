-- uses: observed
SELECT pack_kind, product_name, quantity, unit, price, price_date, store_name
FROM observed
JOIN (VALUES ('fat', 'kg'), ('oil', 'l')) AS kinds (pack_kind, kind_unit) ON lower(unit) = kind_unit
WHERE price > 0 AND quantity > 1 AND contains(lower(product_name), pack_kind)
QUALIFY row_number() OVER (PARTITION BY pack_kind, product_name
                           ORDER BY price_date, store_name, price_id) = 1
