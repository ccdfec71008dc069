-- uses: basket_head_to_head
SELECT count(*) AS days,
       count(*) FILTER (cheaper_store = 'StoreA') AS days_a,
       count(*) FILTER (cheaper_store = 'StoreB') AS days_b,
       count(*) FILTER (cheaper_store = 'Equal') AS days_equal,
       100 * greatest(days_a, days_b, days_equal) / nullif(days, 0) AS win_pct,
       avg(abs_difference) AS avg_gap, max(abs_difference) AS max_gap,
       avg(pct_difference) AS avg_gap_pct, min(pct_difference) AS min_gap_pct,
       max(pct_difference) AS max_gap_pct
FROM basket_head_to_head
