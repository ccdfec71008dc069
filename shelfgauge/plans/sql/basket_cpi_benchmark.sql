-- uses: ranged_items
WITH months AS (
    SELECT store_name, item_name, date_trunc('month', price_date)::DATE AS month_start,
           avg(price) AS mean
    FROM ranged_items WHERE rule_set = 'broad' GROUP BY ALL),
bases AS (SELECT store_name, min(month_start) AS base_month FROM months GROUP BY ALL),
valued AS (
    SELECT store_name, item_name, month_start, mean, arg_max(index_value, release_id) AS official
    FROM months
    JOIN basket_items USING (item_name)
    JOIN official_price_index USING (item_code, month_start)
    WHERE index_value > 0
    GROUP BY ALL),
indices AS (
    SELECT store_name, m.month_start, base_month, count(*) AS items_count,
           sum(m.mean) AS basket_cost, sum(b.mean) AS base_cost,
           100 * sum(m.mean) / sum(b.mean) AS basket_index,
           100 * sum(b.mean * m.official / b.official) / sum(b.mean) AS official_index
    FROM valued m JOIN bases USING (store_name) JOIN valued b USING (store_name, item_name)
    WHERE b.month_start = base_month
    GROUP BY ALL)
SELECT *, if(abs(basket_index - official_index) < 1e-6, 0, basket_index - official_index) AS gap
FROM indices
