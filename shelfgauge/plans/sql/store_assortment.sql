-- uses: observed
SELECT product_name, category_name, count(*) AS observations
FROM observed
WHERE store_name = 'StoreA'
GROUP BY ALL
