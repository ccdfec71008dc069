-- uses: observed, basket_item_match
SELECT item_name, item_code, pack_size, count(price) AS matched,
       count(*) FILTER (price < min_price) AS too_low,
       count(*) FILTER (price > max_price) AS too_high,
       count(*) FILTER (price BETWEEN min_price AND max_price) AS kept,
       avg(price) FILTER (price BETWEEN min_price AND max_price) AS avg_kept_price
FROM basket_items
LEFT JOIN (SELECT item_name, price FROM observed JOIN basket_item_match USING (product_id)
           WHERE rule_set = 'strict') USING (item_name)
GROUP BY ALL
