-- uses: zscore_anomalies
SELECT if(grouping(store_name) = 0, 'store', 'category') AS breakdown,
       coalesce(store_name, category_name) AS group_name, count(*) AS anomalies,
       100 * count(*) / (SELECT count(*) FROM zscore_anomalies) AS share_pct,
       max(abs(z_score)) AS max_abs_z
FROM zscore_anomalies
GROUP BY GROUPING SETS (category_name, store_name)
