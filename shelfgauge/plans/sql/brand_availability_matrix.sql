-- uses: kept_packs
SELECT item_name, brand,
       count(*) FILTER (store_name = 'StoreA') AS observations_a,
       count(*) FILTER (store_name = 'StoreB') AS observations_b,
       if(count(DISTINCT store_name) = 2, 'Both Stores', min(store_name) || ' Only') AS availability
FROM kept_packs
WHERE store_name IN ('StoreA', 'StoreB')
GROUP BY item_name, brand
