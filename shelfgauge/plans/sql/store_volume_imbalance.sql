-- uses: observed
SELECT store_name, count(*) AS observations, count(DISTINCT product_name) AS products,
       min(price_date) AS first_date, max(price_date) AS last_date,
       100 * count(*) / sum(count(*)) OVER () AS share_pct,
       count(*) / min(count(*)) OVER () AS imbalance_ratio
FROM observed
GROUP BY store_name
