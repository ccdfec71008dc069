-- uses: shelf
WITH days AS (
    SELECT category_name, product_name, price_date, store_name, avg(price) AS mean
    FROM shelf GROUP BY ALL)
SELECT category_name, count(*) AS matches,
       count(*) FILTER (b.mean - a.mean >= 1e-6) AS cheaper_a,
       count(*) FILTER (a.mean - b.mean >= 1e-6) AS cheaper_b,
       100 * geomean(a.mean / b.mean) AS price_index
FROM days a JOIN days b USING (category_name, product_name, price_date)
WHERE a.store_name = 'StoreA' AND b.store_name = 'StoreB'
GROUP BY category_name
