-- uses: observed
SELECT * FROM (VALUES
    ('Total Price Observations', (SELECT count(*)::VARCHAR FROM fact_prices)),
    ('Unique Products', (SELECT count(*)::VARCHAR FROM dim_products)),
    ('Stores', (SELECT count(*)::VARCHAR FROM dim_stores)),
    ('Categories', (SELECT count(*)::VARCHAR FROM dim_categories)),
    ('Date Range (Days)', (SELECT count(*)::VARCHAR FROM dim_dates)),
    ('Total Products', (SELECT count(DISTINCT product_name)::VARCHAR FROM observed)),
    ('Date Range', (SELECT format('{} to {}', max(price_date), min(price_date)) FROM dim_dates))
) AS report (metric, metric_value)
