-- Every fact with a known date and store, whatever its product.
SELECT price_date, store_name, price
FROM fact_prices JOIN dim_dates USING (date_id) JOIN dim_stores USING (store_id)
