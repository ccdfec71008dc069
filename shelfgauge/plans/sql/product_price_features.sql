-- uses: shelf
SELECT product_name, arg_min(category_name, price_id) AS category_name, count(*) AS observations,
       avg(price) AS price_mean, coalesce(stddev_samp(price), 0) AS price_std,
       min(price) AS price_min, max(price) AS price_max,
       price_max - price_min AS price_range, price_std / price_mean AS price_cv
FROM shelf
GROUP BY product_name
