-- uses: observed
SELECT product_name, count(*) AS observations,
       count(*) - count(category_name) AS missing_category,
       count(*) - count(unit) AS missing_unit,
       count(*) - count(quantity) AS missing_quantity
FROM observed
GROUP BY product_name
HAVING greatest(missing_category, missing_unit, missing_quantity) > 0
