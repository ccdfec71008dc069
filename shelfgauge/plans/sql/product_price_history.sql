-- uses: observed
SELECT price_id, price_date, store_name, product_name, price
FROM observed
WHERE regexp_matches(product_name, '[Mm][Aa][Ii][Zz][Ee] [Mm][Ee][Aa][Ll]')
