-- uses: brand_availability_matrix
SELECT item_name,
       count(*) FILTER (availability = 'Both Stores') AS common_brands,
       count(*) FILTER (availability = 'StoreA Only') AS only_a,
       count(*) FILTER (availability = 'StoreB Only') AS only_b,
       count(*) AS total_brands, 100 * common_brands / total_brands AS overlap_pct,
       coalesce(string_agg(brand, ', ' ORDER BY brand) FILTER (availability = 'Both Stores'),
                'None') AS common_list
FROM brand_availability_matrix
GROUP BY item_name
