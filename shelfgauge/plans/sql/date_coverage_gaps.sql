-- uses: dated
SELECT store_name, min(price_date) AS first_date, max(price_date) AS last_date,
       (last_date - first_date + 1)::BIGINT AS expected_days,
       count(DISTINCT price_date) AS actual_days, expected_days - actual_days AS missing_days
FROM (SELECT store_name, price_date FROM dated UNION ALL SELECT NULL, price_date FROM dim_dates)
GROUP BY store_name
