-- The observations of staples within their plausible range, under every rule set.
-- uses: observed, basket_item_match
SELECT o.*, m.rule_set, m.item_name
FROM observed o
JOIN basket_item_match m USING (product_id)
JOIN basket_items i USING (item_name)
WHERE o.price BETWEEN i.min_price AND i.max_price
