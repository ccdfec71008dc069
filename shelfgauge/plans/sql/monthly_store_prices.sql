-- uses: dated
SELECT year(price_date)::INT AS year_no, month(price_date)::INT AS month_no,
       monthname(price_date) AS month_name, store_name, count(*) AS observations,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM dated
GROUP BY ALL
