-- The calendar attributes of the master rows' dates.
SELECT DISTINCT price_date, year(price_date)::INT AS year_no, month(price_date)::INT AS month_no,
       day(price_date)::INT AS day_no, quarter(price_date)::INT AS quarter_no,
       (isodow(price_date) - 1)::INT AS day_of_week, week(price_date)::INT AS week_of_year,
       monthname(price_date) AS month_name, isodow(price_date) > 5 AS is_weekend
FROM master_rows
