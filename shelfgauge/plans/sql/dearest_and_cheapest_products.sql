-- uses: product_store_prices
SELECT ranking,
       row_number() OVER (PARTITION BY ranking
           ORDER BY round(place, 6), product_name, store_name, category_name NULLS FIRST)::INT
           AS rank_no,
       product_name, category_name, store_name, observations, avg_price
FROM (SELECT 'dearest' AS ranking, -avg_price AS place, * FROM product_store_prices
      UNION ALL
      SELECT 'cheapest', avg_price, * FROM product_store_prices WHERE avg_price > 0)
QUALIFY rank_no <= 20
