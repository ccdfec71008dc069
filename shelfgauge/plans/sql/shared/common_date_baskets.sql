-- The two stores' strict baskets on the dates on which both have one.
-- uses: ranged_items
SELECT price_date, store_name, count(*) AS items_count, sum(item_price) AS basket_cost
FROM (SELECT price_date, store_name, item_name, avg(price) AS item_price
      FROM ranged_items
      WHERE rule_set = 'strict' AND store_name IN ('StoreA', 'StoreB')
      GROUP BY ALL)
GROUP BY price_date, store_name
QUALIFY count(*) OVER (PARTITION BY price_date) = 2
