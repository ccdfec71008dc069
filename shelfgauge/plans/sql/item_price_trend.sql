-- uses: ranged_items
SELECT item_name, store_name, price_date, avg(price) AS avg_price,
       avg(avg(price)) OVER (PARTITION BY item_name, store_name ORDER BY price_date
                             ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS smoothed_price
FROM ranged_items
WHERE rule_set = 'broad'
GROUP BY item_name, store_name, price_date
