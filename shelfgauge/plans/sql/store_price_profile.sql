-- uses: shelf
SELECT store_name, count(*) AS observations, avg(price) AS avg_price,
       stddev_samp(price) AS std_price, min(price) AS min_price,
       quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS median_price,
       quantile_cont(price, 0.75) AS p75, max(price) AS max_price, p75 - p25 AS iqr
FROM shelf
GROUP BY ROLLUP (store_name)
HAVING count(*) > 0
