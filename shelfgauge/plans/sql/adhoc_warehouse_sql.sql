-- uses: shelf
SELECT month_start, category_name, store_name, count(*) AS observations, avg(price) AS avg_price,
       100 * avg(price) / any_value(market_price) AS price_index
FROM (SELECT *, date_trunc('month', price_date)::DATE AS month_start,
             avg(price) OVER (PARTITION BY month_start, category_name) AS market_price
      FROM shelf)
GROUP BY ALL
