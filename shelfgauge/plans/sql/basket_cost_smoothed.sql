-- uses: daily_basket_cost
SELECT store_name, price_date, basket_cost,
       avg(basket_cost) OVER (PARTITION BY store_name ORDER BY price_date
                              ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS smoothed_cost
FROM daily_basket_cost
