-- uses: daily_store_prices
SELECT * FROM daily_store_prices WHERE price_date >= (SELECT max(price_date) - 30 FROM dim_dates)
