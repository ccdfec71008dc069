-- uses: basket_brands, basket_brand_means
SELECT item_name, if(abs(gap) < 1e-6, 0, gap) AS all_brands_gap, difference AS same_brand_gap,
       if(abs(all_brands_gap - difference) < 1e-6, 0, all_brands_gap - difference) AS mix_effect,
       all_brands_gap * difference < 0 AS reversed
FROM (SELECT item_name, avg(price) FILTER (store_name = 'StoreA')
                      - avg(price) FILTER (store_name = 'StoreB') AS gap
      FROM basket_brands GROUP BY item_name)
LEFT JOIN basket_brand_means USING (item_name)
WHERE gap IS NOT NULL
