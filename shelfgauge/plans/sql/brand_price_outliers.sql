-- uses: single_packs
SELECT price_id, item_name, store_name, brand, price,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM single_packs
JOIN (SELECT item_name, store_name, brand,
             quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
      FROM single_packs GROUP BY ALL HAVING count(*) >= 4) USING (item_name, store_name, brand)
WHERE lower_fence - price > 1e-6 OR price - upper_fence > 1e-6
