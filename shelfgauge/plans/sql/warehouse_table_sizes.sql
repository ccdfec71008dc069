SELECT * FROM (VALUES
    ('dim_stores', (SELECT count(*) FROM dim_stores)),
    ('dim_categories', (SELECT count(*) FROM dim_categories)),
    ('dim_dates', (SELECT count(*) FROM dim_dates)),
    ('dim_products', (SELECT count(*) FROM dim_products)),
    ('fact_prices', (SELECT count(*) FROM fact_prices))) AS sizes (table_name, row_count)
