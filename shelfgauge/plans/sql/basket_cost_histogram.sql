-- uses: daily_basket_cost
WITH bins AS (
    SELECT store_name, bin_no, low + (high - low) * (bin_no - 1) / 20 AS lower_edge,
           low + (high - low) * bin_no / 20 AS upper_edge
    FROM (SELECT store_name, min(basket_cost) AS low, max(basket_cost) AS high,
                 unnest(range(1, 21))::INT AS bin_no
          FROM daily_basket_cost GROUP BY store_name)),
placed AS (
    SELECT store_name, price_date, max(bin_no) AS bin_no
    FROM daily_basket_cost JOIN bins USING (store_name)
    WHERE lower_edge <= basket_cost + 1e-6
    GROUP BY ALL)
SELECT store_name, bin_no, lower_edge, upper_edge, count(price_date) AS days
FROM bins LEFT JOIN placed USING (store_name, bin_no)
GROUP BY ALL
