-- uses: clean_price_rows
SELECT row_id, date_id, store_id, product_id, price,
       CASE WHEN price IS NULL THEN 'no_price'
            WHEN product_name IS NULL THEN 'no_name'
            WHEN date_id IS NULL THEN 'unknown_date'
            WHEN store_id IS NULL THEN 'unknown_store'
            WHEN product_id IS NULL THEN 'unknown_product'
            ELSE 'loaded' END AS outcome
FROM (SELECT r.*,
        (SELECT min(date_id) FROM dim_dates WHERE price_date = r.price_date) AS date_id,
        (SELECT min(store_id) FROM dim_stores WHERE store_name = r.store_name) AS store_id,
        (SELECT min(product_id) FROM dim_products WHERE product_name = r.product_name) AS product_id
      FROM clean_price_rows r)
