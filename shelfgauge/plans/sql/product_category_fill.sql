WITH products AS (SELECT * FROM dim_products LEFT JOIN dim_categories USING (category_id)),
words AS (
    SELECT DISTINCT product_id, category_name,
           unnest(regexp_extract_all(lower(product_name), '\pL+')) AS keyword
    FROM products),
keywords AS (
    SELECT keyword, category_name, (sum(count(*)) OVER word)::BIGINT AS support,
           count(*) / sum(count(*)) OVER word AS confidence
    FROM words
    WHERE category_name IS NOT NULL
    GROUP BY keyword, category_name
    WINDOW word AS (PARTITION BY keyword)
    QUALIFY row_number() OVER (word ORDER BY count(*) DESC, category_name) = 1 AND support >= 3),
best AS (
    SELECT product_id, k.*
    FROM words JOIN keywords k USING (keyword)
    QUALIFY row_number() OVER (PARTITION BY product_id
                               ORDER BY confidence DESC, support DESC, keyword) = 1)
SELECT product_id, product_name, best.category_name, keyword, support, confidence
FROM products LEFT JOIN best USING (product_id)
WHERE products.category_name IS NULL
