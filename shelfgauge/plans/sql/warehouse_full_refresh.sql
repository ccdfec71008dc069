-- uses: clean_price_rows
SELECT unnest(['dim_stores', 'dim_dates', 'dim_categories', 'dim_products', 'fact_prices',
               'skipped']) AS entry,
       unnest([count(DISTINCT store_name), count(DISTINCT price_date),
               count(DISTINCT category_name), count(DISTINCT product_name),
               count(*) FILTER (product_name IS NOT NULL AND price IS NOT NULL),
               count(*) FILTER (product_name IS NULL OR price IS NULL)]) AS row_count
FROM clean_price_rows
