-- The two stores' prices per item on the basket view's common brands.
-- uses: basket_brands
SELECT item_name,
       count(*) FILTER (store_name = 'StoreA') AS n_a,
       count(*) FILTER (store_name = 'StoreB') AS n_b,
       avg(price) FILTER (store_name = 'StoreA') AS mean_a,
       avg(price) FILTER (store_name = 'StoreB') AS mean_b,
       if(abs(mean_a - mean_b) < 1e-6, 0, mean_a - mean_b) AS difference,
       100 * difference / mean_b AS diff_pct,
       var_samp(price) FILTER (store_name = 'StoreA') AS variance_a,
       var_samp(price) FILTER (store_name = 'StoreB') AS variance_b
FROM (SELECT * FROM basket_brands
      WHERE store_name IN ('StoreA', 'StoreB')
      QUALIFY count(DISTINCT store_name) OVER (PARTITION BY item_name, brand) = 2)
GROUP BY item_name
