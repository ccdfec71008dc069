WITH products AS (
    SELECT *, lower(product_name) AS name,
           lower(regexp_replace(unit, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS plain_unit
    FROM dim_products)
SELECT product_id, rule_set, product_name, arg_min(item_name, rule_id) AS item_name
FROM products JOIN basket_rules USING (quantity)
WHERE list_contains(units, plain_unit)
  AND len(list_filter(all_words, lambda w: NOT contains(name, w))) = 0
  AND (len(any_words) = 0 OR len(list_filter(any_words, lambda w: contains(name, w))) > 0)
  AND len(list_filter(no_words, lambda w: contains(name, w))) = 0
GROUP BY ALL
