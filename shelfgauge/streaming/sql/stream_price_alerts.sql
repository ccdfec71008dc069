-- uses: clean_price_rows, shelf
SELECT row_id, price_date, store_name, product_name, price, avg_price, std_price,
       (price - avg_price) / std_price AS z_score
FROM clean_price_rows
JOIN (SELECT product_name, avg(price) AS avg_price, stddev_samp(price) AS std_price
      FROM shelf GROUP BY product_name HAVING count(DISTINCT price) > 1) USING (product_name)
WHERE price > 0 AND abs(z_score) - 2.5 > 1e-9
