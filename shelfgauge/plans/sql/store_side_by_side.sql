-- uses: product_store_prices
SELECT row_number() OVER (ORDER BY round(abs(difference), 6) DESC, product_name,
                                   category_name NULLS FIRST)::INT AS rank_no,
       *, if(difference < 0, 'StoreA', 'StoreB') AS cheaper_store
FROM (SELECT a.product_name, a.category_name, a.avg_price AS avg_a, b.avg_price AS avg_b,
             if(abs(avg_a - avg_b) < 1e-6, 0, avg_a - avg_b) AS difference
      FROM product_store_prices a
      JOIN product_store_prices b ON a.product_name = b.product_name
                                 AND a.category_name IS NOT DISTINCT FROM b.category_name
      WHERE a.store_name = 'StoreA' AND a.observations > 3
        AND b.store_name = 'StoreB' AND b.observations > 3)
QUALIFY rank_no <= 50
