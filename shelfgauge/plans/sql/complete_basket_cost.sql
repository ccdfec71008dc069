-- uses: common_date_baskets
SELECT price_date, store_name, items_count,
       greatest(4, floor(0.6 * max(items_count) OVER ()))::BIGINT AS required_items, basket_cost
FROM common_date_baskets
QUALIFY items_count >= required_items
