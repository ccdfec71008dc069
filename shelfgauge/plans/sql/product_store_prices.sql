SELECT product_name, category_name, store_name, count(*) AS observations,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM fact_prices
JOIN dim_stores USING (store_id)
JOIN dim_products USING (product_id)
LEFT JOIN dim_categories USING (category_id)
GROUP BY ALL
