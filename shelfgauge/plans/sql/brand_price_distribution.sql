-- uses: single_packs
SELECT item_name, store_name, brand, count(*) AS observations, avg(price) AS avg_price,
       stddev_samp(price) AS std_price
FROM single_packs
GROUP BY ALL
