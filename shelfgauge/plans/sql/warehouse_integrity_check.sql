SELECT * FROM (VALUES
    ('unknown_date', (SELECT count(*) FROM fact_prices ANTI JOIN dim_dates USING (date_id))),
    ('unknown_store', (SELECT count(*) FROM fact_prices ANTI JOIN dim_stores USING (store_id))),
    ('unknown_product',
        (SELECT count(*) FROM fact_prices ANTI JOIN dim_products USING (product_id))),
    ('unknown_category',
        (SELECT count(category_id) FROM dim_products ANTI JOIN dim_categories USING (category_id))),
    ('repeated_product_name',
        (SELECT count(product_name) - count(DISTINCT product_name) FROM dim_products)),
    ('repeated_category_name',
        (SELECT count(category_name) - count(DISTINCT category_name) FROM dim_categories)),
    ('repeated_observation',
        (SELECT count(*) - count(DISTINCT (date_id, store_id, product_id)) FROM fact_prices)),
    ('price_not_positive', (SELECT count(*) FROM fact_prices WHERE price <= 0))
) AS checks (check_name, violations)
