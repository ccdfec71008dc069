-- uses: shelf
WITH means AS (SELECT store_name, price_date, avg(price) AS mean FROM shelf GROUP BY ALL),
days AS (
    SELECT store_name,
           unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS day
    FROM means GROUP BY store_name HAVING max(price_date) - min(price_date) >= 13),
trended AS (
    SELECT d.store_name, d.day, isodow(d.day) AS weekday, m.mean AS level,
           if(count(*) OVER week = 7, avg(m.mean) OVER week, NULL) AS trend
    FROM days d ASOF JOIN means m ON d.store_name = m.store_name AND d.day >= m.price_date
    WINDOW week AS (PARTITION BY d.store_name ORDER BY d.day
                    ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
pattern AS (
    SELECT store_name, weekday,
           avg(level - trend) - avg(avg(level - trend)) OVER (PARTITION BY store_name) AS season
    FROM trended GROUP BY store_name, weekday)
SELECT store_name, day AS price_date, level AS observed, trend,
       if(abs(season) < 1e-6, 0, season) AS seasonal,
       if(abs(level - trend - season) < 1e-6, 0, level - trend - season) AS residual
FROM trended JOIN pattern USING (store_name, weekday)
