-- uses: single_pack_brand_means
SELECT item_name, common_brands AS brands, mean_a AS weighted_a, mean_b AS weighted_b,
       difference, diff_pct, if(abs(overall) < 1e-6, 0, overall) AS overall_difference,
       if(overall_difference < 0, 'StoreA', 'StoreB') AS overall_winner
FROM (SELECT *, avg(difference) OVER () AS overall FROM single_pack_brand_means)
