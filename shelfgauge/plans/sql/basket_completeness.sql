-- uses: common_date_baskets
SELECT items_count, greatest(4, floor(0.6 * max(items_count) OVER ()))::BIGINT AS required_items,
       count(*) AS baskets, items_count >= required_items AS is_enough
FROM common_date_baskets
GROUP BY items_count
