-- uses: shelf
SELECT count(*) AS observations, count(DISTINCT product_name) AS products,
       count(DISTINCT category_name) AS categories,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       min(price_date) AS first_date, max(price_date) AS last_date,
       (last_date - first_date)::INT AS span_days
FROM shelf
