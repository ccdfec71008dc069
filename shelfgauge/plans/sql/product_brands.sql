WITH names AS (
    SELECT product_id, product_name, upper(replace(product_name, 'ß', 'SS')) AS name,
           regexp_extract_all(name, '[^\t-\r\x85\pZ]+') AS words
    FROM dim_products),
found AS (
    SELECT product_id, product_name,
           coalesce((SELECT arg_min(term, term_id) FROM brand_terms
                     WHERE brand_list = 'short' AND contains(name, term)),
                    words[1], 'UNKNOWN') AS short_brand,
           coalesce((SELECT arg_min(term, term_id) FROM brand_terms
                     WHERE brand_list = 'long' AND contains(name, term)),
                    list_filter(words, lambda w: length(w) > 2 AND w NOT IN (
                        'FORTIFIED', 'WHITE', 'UHT', 'LONG', 'LIFE', 'NON-AROMATIC', 'COOKING',
                        'TEA', 'LEAVES'))[1],
                    words[1], 'UNKNOWN') AS long_brand
    FROM names),
titled AS (
    SELECT product_id, product_name,
           list_transform([short_brand, long_brand], lambda b: array_to_string(list_transform(
               range(1, length(b) + 1),
               lambda i: if(i > 1 AND regexp_matches(b[i - 1], '[\p{Lu}\p{Ll}\p{Lt}]'),
                            lower(b[i]), b[i])), '')) AS brands
    FROM found)
SELECT product_id, product_name, brands[1] AS short_brand, brands[2] AS long_brand FROM titled
