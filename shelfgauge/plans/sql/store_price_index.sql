-- uses: shelf
WITH weeks AS (
    SELECT store_name, product_name, date_trunc('week', price_date)::DATE AS week_start,
           avg(price) AS mean
    FROM shelf GROUP BY ALL),
links AS (
    SELECT w.store_name, w.week_start, count(earlier.mean) AS matched_products,
           geomean(w.mean / earlier.mean) AS link
    FROM (SELECT *, (SELECT max(o.week_start) FROM weeks o
                     WHERE o.store_name = weeks.store_name AND o.week_start < weeks.week_start)
                        AS week_before
          FROM weeks) w
    LEFT JOIN weeks earlier ON earlier.store_name = w.store_name
                           AND earlier.product_name = w.product_name
                           AND earlier.week_start = w.week_before
    GROUP BY ALL)
SELECT store_name, week_start, matched_products,
       if(abs(100 * (link - 1)) < 1e-6, 0, 100 * (link - 1)) AS pct_change,
       100 * product(coalesce(link, 1)) OVER (PARTITION BY store_name ORDER BY week_start)
           AS price_index
FROM links
