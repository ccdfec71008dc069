-- uses: shelf
SELECT category_name,
       count(DISTINCT product_name) FILTER (store_name = 'StoreA') AS products_a,
       count(DISTINCT product_name) FILTER (store_name = 'StoreB') AS products_b,
       avg(price) FILTER (store_name = 'StoreA') AS avg_a,
       avg(price) FILTER (store_name = 'StoreB') AS avg_b,
       if(abs(avg_a - avg_b) < 1e-6, 0, avg_a - avg_b) AS difference,
       100 * difference / avg_b AS diff_pct
FROM shelf
WHERE store_name IN ('StoreA', 'StoreB')
GROUP BY category_name
