SELECT price_id, price_date, year_no, month_no, quarter_no, week_of_year, day_of_week, month_name,
       is_weekend, store_name, product_name, category_name, unit, quantity,
       regexp_replace(quantity::VARCHAR::DECIMAL(38, 18)::VARCHAR, '(\.\d+?)0*$', '\1') || unit
           AS pack_size,
       price, source_file
FROM fact_prices
JOIN dim_dates USING (date_id)
JOIN dim_stores USING (store_id)
JOIN dim_products USING (product_id)
LEFT JOIN dim_categories USING (category_id)
