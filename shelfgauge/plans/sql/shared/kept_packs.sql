-- The single packs that are no outliers.
-- uses: single_packs, brand_price_outliers
SELECT * FROM single_packs ANTI JOIN brand_price_outliers USING (price_id)
