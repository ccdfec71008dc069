-- uses: observed, sized_products
WITH rules AS (
    SELECT *, quantity * factor AS rule_size
    FROM basket_rules JOIN unit_factors ON unit_text = lower(trim(units[1]))
    WHERE rule_set = 'broad' AND quantity > 0),
staples AS (
    SELECT product_id, item_name, base_unit, size, rule_size
    FROM sized_products JOIN rules USING (base_unit)
    WHERE len(list_filter(all_words, lambda w: NOT contains(name, w))) = 0
      AND (len(any_words) = 0 OR len(list_filter(any_words, lambda w: contains(name, w))) > 0)
      AND len(list_filter(no_words, lambda w: contains(name, w))) = 0
    QUALIFY rule_id = min(rule_id) OVER (PARTITION BY product_id)),
levels AS (
    SELECT item_name, base_unit, store_name, count(*) AS observations,
           count(*) FILTER (abs(size - rule_size) > 1e-9) AS other_sizes,
           avg(price / size) AS avg_unit_price, min(price / size) AS min_unit_price
    FROM observed JOIN staples USING (product_id) JOIN basket_items USING (item_name)
    WHERE price / size * rule_size BETWEEN min_price - 1e-6 AND max_price + 1e-6
    GROUP BY ALL)
SELECT * EXCLUDE (premium), if(premium < 1e-6, 0, premium) AS premium_pct
FROM (SELECT *, 100 * avg_unit_price / min(avg_unit_price) OVER (PARTITION BY item_name, base_unit)
                - 100 AS premium
      FROM levels)
