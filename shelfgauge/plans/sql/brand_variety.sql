-- uses: basket_brands
SELECT item_name, store_name, count(*) AS observations, count(DISTINCT brand) AS brands
FROM basket_brands
GROUP BY CUBE (item_name, store_name)
HAVING count(*) > 0
