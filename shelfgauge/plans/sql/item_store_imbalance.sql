-- uses: single_packs
WITH by_store AS (SELECT item_name, store_name, count(*) AS facts FROM single_packs GROUP BY ALL),
by_brand AS (SELECT item_name, brand, count(*) AS facts FROM single_packs GROUP BY ALL)
SELECT item_name, observations, stores, brands, imbalance_ratio, top_brands
FROM (SELECT item_name, sum(facts)::BIGINT AS observations, count(*) AS stores,
             if(count(*) > 1, max(facts) / min(facts), NULL) AS imbalance_ratio
      FROM by_store GROUP BY item_name)
JOIN (SELECT item_name, count(*) AS brands, list(brand ORDER BY facts DESC, brand)[:3] AS top_brands
      FROM by_brand GROUP BY item_name) USING (item_name)
