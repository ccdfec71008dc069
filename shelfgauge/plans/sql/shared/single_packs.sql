-- The observations of the single-pack view with their brand.
-- uses: observed, basket_item_match, product_brands
SELECT o.*, m.item_name, b.long_brand AS brand
FROM observed o
JOIN basket_item_match m USING (product_id)
JOIN product_brands b USING (product_id)
WHERE m.rule_set = 'piece' AND o.price > 0
