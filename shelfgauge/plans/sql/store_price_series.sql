-- uses: shelf_periods
SELECT grain, period_start, store_name, count(*) AS observations, avg(price) AS avg_price
FROM shelf_periods
GROUP BY ALL
