-- uses: dated
WITH weeks AS (
    SELECT store_name, date_trunc('week', price_date)::DATE AS week_start, avg(price) AS mean
    FROM dated GROUP BY ALL),
changes AS (
    SELECT w.store_name, w.week_start, w.mean AS current_avg, earlier.mean AS previous_avg,
           100 * (w.mean - earlier.mean) / nullif(earlier.mean, 0) AS change
    FROM weeks w
    ASOF JOIN weeks earlier ON w.store_name = earlier.store_name
                           AND w.week_start > earlier.week_start)
SELECT * EXCLUDE (change), if(abs(change) < 1e-6, 0, change) AS pct_change FROM changes
