-- uses: clean_price_rows
SELECT store_name, count(*) AS total_rows, count(price) AS valid_prices,
       count(*) FILTER (price IS NULL) AS missing_prices,
       100 * missing_prices / total_rows AS missing_pct,
       count(*) FILTER (product_name IS NULL) AS missing_names,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM clean_price_rows
GROUP BY store_name
