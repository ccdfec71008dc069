-- uses: product_store_prices
SELECT * FROM product_store_prices WHERE observations > 5
