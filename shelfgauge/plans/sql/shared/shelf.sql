-- The observations with a positive price and a named category.
-- uses: observed
SELECT * FROM observed WHERE price > 0 AND category_name IS NOT NULL
