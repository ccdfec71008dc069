-- uses: ranged_items, daily_basket_cost
SELECT price_date, store_name, count(*) AS observations, items_count, basket_cost
FROM ranged_items JOIN daily_basket_cost USING (price_date, store_name)
WHERE rule_set = 'broad'
GROUP BY ALL
