-- uses: daily_store_prices
SELECT * FROM daily_store_prices
