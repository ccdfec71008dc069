-- uses: dated
SELECT store_name, day_group, count(*) AS observations,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM (SELECT *, dayname(price_date) AS day_group FROM dated
      UNION ALL
      SELECT *, if(isodow(price_date) > 5, 'Weekend', 'Weekday') FROM dated)
GROUP BY ALL
