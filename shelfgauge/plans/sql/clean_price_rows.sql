WITH cells AS (
    SELECT row_id, price_date, store_name, source_file,
           if(COLUMNS('.*_[12]') IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan',
                                     'None'), NULL, COLUMNS('.*_[12]')) AS "\0"
    FROM master_rows)
SELECT row_id, price_date, store_name, coalesce(name_1, name_2) AS product_name,
       [price_1, price_2]
           .list_transform(lambda p: p.replace('KES', '').replace('KSH', '').replace(chr(160), '')
               .replace(',', '').regexp_replace('^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
           .list_filter(lambda p: regexp_full_match(p, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AND isfinite(TRY_CAST(p AS DOUBLE)))[1]::DOUBLE AS price,
       coalesce(category_2, category_1) AS category_name, coalesce(unit_1, unit_2) AS unit,
       coalesce(quantity_1, quantity_2) AS quantity, source_file
FROM cells
