-- uses: shelf
WITH days AS (
    SELECT store_name, category_name, product_name, price_date, avg(price) AS mean
    FROM shelf GROUP BY ALL),
steps AS (
    SELECT store_name, category_name, mean - lag(mean) OVER listing AS step,
           lag(mean) OVER listing AS earlier
    FROM days
    WINDOW listing AS (PARTITION BY store_name, category_name, product_name ORDER BY price_date))
SELECT store_name, category_name, count(*) AS comparisons,
       count(*) FILTER (step >= 1e-6) AS rises, count(*) FILTER (step <= -1e-6) AS cuts,
       100 * (rises + cuts) / comparisons AS changed_pct,
       avg(100 * abs(step) / earlier) FILTER (abs(step) >= 1e-6) AS avg_change_pct
FROM steps
WHERE step IS NOT NULL
GROUP BY store_name, category_name
