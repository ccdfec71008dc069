-- The observations of the basket view with their brand.
-- uses: ranged_items, product_brands
SELECT r.*, b.short_brand AS brand
FROM ranged_items r JOIN product_brands b USING (product_id)
WHERE r.rule_set = 'broad'
