-- The products whose columns give a size, in its base unit.
SELECT product_id, lower(product_name) AS name, base_unit, quantity * factor AS size
FROM dim_products
JOIN unit_factors
  ON unit_text = lower(regexp_replace(unit, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
WHERE quantity > 0 AND NOT isnan(quantity)
