-- uses: item_price_trend
SELECT price_date, count(*) AS items_count, sum(a.avg_price) AS cost_a, sum(b.avg_price) AS cost_b,
       if(abs(cost_a - cost_b) < 1e-6, 0, cost_a - cost_b) AS difference
FROM item_price_trend a JOIN item_price_trend b USING (price_date, item_name)
WHERE a.store_name = 'StoreA' AND b.store_name = 'StoreB'
GROUP BY price_date
