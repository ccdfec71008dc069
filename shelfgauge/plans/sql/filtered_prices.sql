-- uses: shelf
SELECT price_id, price_date, store_name, product_name, category_name, price
FROM shelf
WHERE price_date BETWEEN DATE '2025-12-01' AND DATE '2026-02-15'
  AND store_name = 'StoreB'
  AND regexp_matches(product_name, 'flour|milk|ri[cs]e', 'i')
  AND price BETWEEN 100 AND 1000
