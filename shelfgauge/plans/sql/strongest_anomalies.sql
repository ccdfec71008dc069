-- uses: zscore_anomalies
SELECT row_number() OVER (ORDER BY round(abs(z_score), 6) DESC, price_id)::INT AS rank_no, *
FROM zscore_anomalies
QUALIFY rank_no <= 20
