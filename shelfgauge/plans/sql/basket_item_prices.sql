-- uses: ranged_items
SELECT item_name, store_name, count(*) AS observations, count(DISTINCT product_name) AS products,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM ranged_items
WHERE rule_set = 'broad'
GROUP BY ALL
