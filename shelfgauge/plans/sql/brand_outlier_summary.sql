-- uses: brand_price_outliers
SELECT item_name, store_name, brand, count(*) AS outliers,
       min(price) AS min_price, max(price) AS max_price
FROM brand_price_outliers
GROUP BY ALL
