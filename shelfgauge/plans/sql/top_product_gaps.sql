-- uses: shelf
SELECT row_number() OVER (ORDER BY round(gap, 6) DESC, product_name)::INT AS rank_no,
       *, 100 * gap / least(avg_a, avg_b) AS gap_pct
FROM (SELECT product_name,
             avg(price) FILTER (store_name = 'StoreA') AS avg_a,
             avg(price) FILTER (store_name = 'StoreB') AS avg_b,
             if(abs(avg_a - avg_b) < 1e-6, 0, abs(avg_a - avg_b)) AS gap
      FROM shelf GROUP BY product_name)
WHERE gap IS NOT NULL
QUALIFY rank_no <= 10
