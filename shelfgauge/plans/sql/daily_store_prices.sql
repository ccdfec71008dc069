-- uses: dated
SELECT price_date, store_name, count(*) AS observations,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM dated
GROUP BY ALL
