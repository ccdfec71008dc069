-- Each product name of the master rows with its earliest known attributes.
-- uses: clean_price_rows
SELECT product_name, category_name, unit,
       if(regexp_full_match(size, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(TRY_CAST(size AS DOUBLE)), TRY_CAST(size AS DOUBLE), NULL) AS quantity,
       first_date, last_date, row_count
FROM (SELECT product_name,
             any_value(category_name ORDER BY price_date, store_name, row_id) AS category_name,
             any_value(unit ORDER BY price_date, store_name, row_id) AS unit,
             regexp_replace(any_value(quantity ORDER BY price_date, store_name, row_id),
                            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS size,
             min(price_date) AS first_date, max(price_date) AS last_date, count(*) AS row_count
      FROM clean_price_rows
      WHERE product_name IS NOT NULL
      GROUP BY product_name)
