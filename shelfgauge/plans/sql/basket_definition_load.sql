WITH products AS (
    SELECT *, lower(product_name) AS name,
           lower(regexp_replace(unit, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS plain_unit
    FROM dim_products),
fits AS (
    SELECT product_id, rule_id, item_name,
           rule_id = min(rule_id) OVER (PARTITION BY product_id, rule_set) AS won
    FROM products JOIN basket_rules USING (quantity)
    WHERE list_contains(units, plain_unit)
      AND len(list_filter(all_words, lambda w: NOT contains(name, w))) = 0
      AND (len(any_words) = 0 OR len(list_filter(any_words, lambda w: contains(name, w))) > 0)
      AND len(list_filter(no_words, lambda w: contains(name, w))) = 0),
claims AS (
    SELECT 'item' AS kind, item_name AS entry, product_id, won FROM fits
    UNION ALL SELECT 'rule', rule_id::VARCHAR, product_id, won FROM fits
    UNION ALL SELECT 'term', term_id::VARCHAR, product_id,
                     term_id = min(term_id) OVER (PARTITION BY product_id, brand_list)
    FROM products JOIN brand_terms ON contains(upper(replace(product_name, 'ß', 'SS')), term)),
entries AS (
    SELECT 'item' AS kind, item_name AS entry, min_price > max_price AS invalid FROM basket_items
    UNION ALL SELECT 'rule', rule_id::VARCHAR, item_name NOT IN (SELECT item_name FROM basket_items)
    FROM basket_rules
    UNION ALL SELECT 'term', term_id::VARCHAR, regexp_full_match(term, '[\t-\r\x85\pZ]*')
    FROM brand_terms)
SELECT kind, entry, count(DISTINCT product_id) AS products_fit,
       count(DISTINCT product_id) FILTER (won) AS products_won,
       CASE WHEN invalid THEN 'invalid' WHEN products_fit = 0 THEN 'unused'
            WHEN products_won = 0 THEN 'shadowed' ELSE 'ok' END AS status
FROM entries LEFT JOIN claims USING (kind, entry)
GROUP BY kind, entry, invalid
