-- uses: observed, product_brands
SELECT row_number() OVER (ORDER BY count(*) DESC, long_brand)::INT AS rank_no,
       long_brand AS brand, count(*) AS observations, avg(price) AS avg_price
FROM observed JOIN product_brands USING (product_id)
WHERE price > 0
GROUP BY long_brand
QUALIFY rank_no <= 20
