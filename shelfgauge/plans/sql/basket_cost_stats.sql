-- uses: daily_basket_cost
SELECT store_name, count(*) AS days, avg(basket_cost) AS avg_cost,
       if(stddev_samp(basket_cost) < 1e-6, 0, stddev_samp(basket_cost)) AS std_cost,
       min(basket_cost) AS min_cost, quantile_cont(basket_cost, 0.25) AS p25,
       quantile_cont(basket_cost, 0.5) AS median_cost, quantile_cont(basket_cost, 0.75) AS p75,
       max(basket_cost) AS max_cost
FROM daily_basket_cost
GROUP BY store_name
