-- uses: shelf
WITH shared AS (
    SELECT product_name FROM shelf GROUP BY product_name HAVING count(DISTINCT store_name) > 1
    QUALIFY count(*) OVER () > 5),
levels AS (
    SELECT store_name, price_date, avg(price) AS mean
    FROM shelf SEMI JOIN shared USING (product_name) GROUP BY ALL),
paired AS (
    SELECT a.store_name AS store_a, b.store_name AS store_b,
           if(a.price_date = b.price_date, a.mean, NULL) AS x,
           if(a.price_date = b.price_date, b.mean, NULL) AS y
    FROM levels a JOIN levels b ON a.store_name < b.store_name)
SELECT store_a, store_b, count(x) AS common_days,
       if(max(x) - min(x) > 1e-6 AND max(y) - min(y) > 1e-6, corr(x, y), NULL) AS correlation
FROM paired
GROUP BY store_a, store_b
