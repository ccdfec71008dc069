-- uses: kept_packs
SELECT item_name, store_name,
       row_number() OVER (PARTITION BY item_name, store_name ORDER BY price DESC, price_id)::INT
           AS rank_no,
       price_id, product_name, brand, price, avg_price, median_price
FROM kept_packs
JOIN (SELECT item_name, store_name, avg(price) AS avg_price, median(price) AS median_price
      FROM kept_packs GROUP BY ALL) USING (item_name, store_name)
QUALIFY rank_no <= 10
