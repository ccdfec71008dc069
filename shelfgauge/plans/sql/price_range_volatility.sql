-- uses: observed
SELECT row_number() OVER (ORDER BY round(volatility_pct, 6) DESC, product_name, store_name,
                                   category_name NULLS FIRST)::INT AS rank_no, *
FROM (SELECT product_name, category_name, store_name, count(*) AS observations,
             avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
             max_price - min_price AS price_range, price_range / avg_price * 100 AS volatility_pct
      FROM observed GROUP BY product_name, category_name, store_name)
WHERE observations > 5 AND abs(avg_price) >= 1e-6
QUALIFY rank_no <= 30
