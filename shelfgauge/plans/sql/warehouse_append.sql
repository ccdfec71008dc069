-- uses: clean_price_rows
WITH old AS (SELECT * FROM fact_prices JOIN dim_stores USING (store_id)),
named AS (SELECT * FROM dim_products LEFT JOIN dim_categories USING (category_id)),
fresh AS (SELECT * FROM clean_price_rows ANTI JOIN old USING (store_name, source_file)),
category_of AS (
    SELECT product_name, first(category_name ORDER BY product_id) AS category_name
    FROM named GROUP BY product_name
    UNION ALL
    SELECT product_name, any_value(category_name ORDER BY price_date, store_name, row_id)
    FROM fresh ANTI JOIN dim_products USING (product_name) GROUP BY product_name),
merged AS (
    SELECT store_name, product_name, category_name, price, false AS is_new
    FROM old JOIN named USING (product_id)
    UNION ALL
    SELECT store_name, product_name, category_of.category_name, price, true
    FROM fresh JOIN category_of USING (product_name) WHERE price IS NOT NULL)
SELECT store_name, product_name, category_name, count(*) AS observations,
       count(*) FILTER (is_new) AS added, avg(price) AS avg_price
FROM merged
GROUP BY ALL
