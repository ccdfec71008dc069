-- uses: shelf
SELECT row_number() OVER (ORDER BY round(cv_pct, 6) DESC NULLS LAST, product_name)::INT AS rank_no,
       *
FROM (SELECT product_name, avg(price) AS avg_price, stddev_samp(price) AS std_price,
             std_price / avg_price * 100 AS cv_pct
      FROM shelf GROUP BY product_name)
QUALIFY rank_no <= 20
