-- uses: complete_basket_cost
SELECT price_date, a.basket_cost AS cost_a, b.basket_cost AS cost_b,
       if(abs(cost_a - cost_b) < 1e-6, 0, cost_a - cost_b) AS difference,
       CASE sign(difference) WHEN -1 THEN 'StoreA' WHEN 1 THEN 'StoreB' ELSE 'Equal' END
           AS cheaper_store,
       abs(difference) AS abs_difference,
       100 * abs_difference / greatest(cost_a, cost_b) AS pct_difference
FROM complete_basket_cost a JOIN complete_basket_cost b USING (price_date)
WHERE a.store_name = 'StoreA' AND b.store_name = 'StoreB'
