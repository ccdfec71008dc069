-- uses: basket_brands
SELECT store_name,
       row_number() OVER (PARTITION BY store_name ORDER BY count(*) DESC, brand)::INT AS rank_no,
       brand, count(*) AS observations
FROM basket_brands
GROUP BY store_name, brand
QUALIFY rank_no <= 10
