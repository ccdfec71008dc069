-- uses: ranged_items
SELECT price_date, store_name, count(*) AS items_count, sum(item_price) AS basket_cost
FROM (SELECT price_date, store_name, item_name, avg(price) AS item_price
      FROM ranged_items WHERE rule_set = 'broad' GROUP BY ALL)
GROUP BY ALL
