-- uses: ranged_items
SELECT item_name, store_name, count(*) AS observations, min(price) AS min_price,
       quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS median_price,
       quantile_cont(price, 0.75) AS p75, max(price) AS max_price
FROM ranged_items
WHERE rule_set = 'broad'
GROUP BY ALL
