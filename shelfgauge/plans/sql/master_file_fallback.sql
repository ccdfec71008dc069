WITH cells AS (
    SELECT *,
           regexp_replace(replace(price_1, ',', ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
               AS digits,
           ['', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None'] AS markers
    FROM master_rows)
SELECT row_id, price_date, store_name,
       if(list_contains(markers, name_1), NULL, name_1) AS product_name,
       if(list_contains(markers, category_1), NULL, category_1) AS category_name,
       TRY_CAST(digits AS DOUBLE) AS price
FROM cells
WHERE regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
  AND isfinite(price) AND price > 0
