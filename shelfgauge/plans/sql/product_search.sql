-- uses: observed
SELECT row_number() OVER (ORDER BY price_date DESC, store_name, price_id)::INT AS rank_no,
       price_id, price_date, store_name, product_name, category_name, price
FROM observed
WHERE regexp_matches(product_name, '[Mm][Aa][Ii][Zz][Ee]')
QUALIFY rank_no <= 50
