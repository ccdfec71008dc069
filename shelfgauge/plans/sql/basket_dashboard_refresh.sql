-- uses: basket_brands, basket_cost_stats
SELECT store_name, count(*) AS observations, count(DISTINCT product_name) AS products,
       count(DISTINCT brand) AS brands, count(DISTINCT item_name) AS items_count,
       count(DISTINCT price_date) AS days, (max(price_date) - min(price_date))::INT AS span_days,
       any_value(avg_cost) AS avg_basket_cost
FROM basket_brands JOIN basket_cost_stats USING (store_name)
GROUP BY store_name
