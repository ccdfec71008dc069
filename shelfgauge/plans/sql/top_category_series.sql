-- uses: shelf, shelf_periods
SELECT grain, period_start, category_name, avg(price) AS avg_price
FROM shelf_periods
WHERE category_name IN (SELECT category_name FROM shelf
                        GROUP BY category_name ORDER BY count(*) DESC, category_name LIMIT 5)
GROUP BY ALL
