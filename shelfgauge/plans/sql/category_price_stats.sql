-- uses: observed
SELECT category_name, count(DISTINCT product_name) AS products, count(*) AS observations,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       stddev_samp(price) AS std_price
FROM observed
WHERE category_name IS NOT NULL
GROUP BY ALL
