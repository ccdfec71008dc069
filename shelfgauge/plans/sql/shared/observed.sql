-- Every fact with a known date, store and product.
SELECT f.price_id, f.product_id, d.price_date, s.store_name, p.product_name, c.category_name,
       p.unit, p.quantity, f.price
FROM fact_prices f
JOIN dim_dates d USING (date_id)
JOIN dim_stores s USING (store_id)
JOIN dim_products p USING (product_id)
LEFT JOIN dim_categories c USING (category_id)
