-- uses: observed
SELECT row_number() OVER (ORDER BY count(*) DESC, product_name, category_name NULLS FIRST)::INT
           AS rank_no,
       product_name, category_name, count(*) AS observations, count(DISTINCT store_name) AS stores,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM observed
GROUP BY product_name, category_name
QUALIFY rank_no <= 30
