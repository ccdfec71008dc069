-- uses: price_details
SELECT row_number() OVER (ORDER BY price_id)::INT AS rank_no, *
FROM price_details
QUALIFY rank_no <= 20
