-- uses: observed
SELECT row_number() OVER (ORDER BY round(avg(price), 6), store_name)::INT AS rank_no,
       store_name, count(*) AS observations, avg(price) AS avg_price, median(price) AS median_price
FROM observed
GROUP BY store_name
