-- Each shelf price once per grain, with the first day of its period.
-- uses: shelf
SELECT *, unnest(['daily', 'weekly', 'monthly']) AS grain,
       unnest([price_date, date_trunc('week', price_date)::DATE,
               date_trunc('month', price_date)::DATE]) AS period_start
FROM shelf
