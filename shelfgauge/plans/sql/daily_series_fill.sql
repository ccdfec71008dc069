-- uses: shelf
WITH means AS (SELECT product_name, price_date, avg(price) AS mean FROM shelf GROUP BY ALL),
days AS (
    SELECT product_name,
           unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS day
    FROM means GROUP BY product_name HAVING count(*) >= 10)
SELECT d.product_name, d.day AS price_date, m.mean AS avg_price, m.price_date < d.day AS is_filled
FROM days d ASOF JOIN means m ON d.product_name = m.product_name AND d.day >= m.price_date
