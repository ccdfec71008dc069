-- uses: shelf
SELECT price_id, price_date, store_name, product_name, category_name, price,
       avg(price) OVER product AS avg_price, stddev_samp(price) OVER product AS std_price,
       (price - avg_price) / nullif(std_price, 0) AS z_score
FROM shelf
WINDOW product AS (PARTITION BY product_name)
QUALIFY abs(z_score) - 2.5 > 1e-9
