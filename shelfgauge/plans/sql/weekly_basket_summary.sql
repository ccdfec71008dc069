-- uses: complete_basket_cost
SELECT format('{}/{}', monday, monday + 6) AS year_week, store_name, count(*) AS baskets,
       avg(basket_cost) AS avg_cost,
       if(stddev_samp(basket_cost) < 1e-6, 0, stddev_samp(basket_cost)) AS std_cost
FROM (SELECT *, date_trunc('week', price_date)::DATE AS monday FROM complete_basket_cost)
GROUP BY monday, store_name
