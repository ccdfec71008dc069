-- uses: shelf
WITH categories AS (
    SELECT category_name, count(*) AS observations, avg(price) AS avg_price FROM shelf GROUP BY ALL)
SELECT ranking,
       row_number() OVER (PARTITION BY ranking ORDER BY score DESC, category_name)::INT AS rank_no,
       category_name, observations, avg_price
FROM (SELECT 'largest' AS ranking, observations AS score, * FROM categories
      UNION ALL
      SELECT 'dearest', round(avg_price, 6), * FROM categories)
QUALIFY rank_no <= 10
