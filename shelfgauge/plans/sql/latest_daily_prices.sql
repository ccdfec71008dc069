-- uses: daily_store_prices
SELECT row_number() OVER (ORDER BY price_date DESC, store_name)::INT AS rank_no, *
FROM daily_store_prices
QUALIFY rank_no <= 30
