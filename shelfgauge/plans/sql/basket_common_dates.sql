-- uses: ranged_items
SELECT *, 100 * kept_observations / nullif(sum(kept_observations) OVER (), 0) AS share_pct
FROM (SELECT store_name, count(DISTINCT price_date) AS all_days, count(*) AS all_observations,
             count(DISTINCT common_date) AS common_days, count(common_date) AS kept_observations,
             min(common_date) AS first_date, max(common_date) AS last_date
      FROM (SELECT *, if(count(DISTINCT store_name) OVER (PARTITION BY price_date) = 2,
                         price_date, NULL) AS common_date
            FROM ranged_items
            WHERE rule_set = 'strict' AND store_name IN ('StoreA', 'StoreB'))
      GROUP BY store_name)
