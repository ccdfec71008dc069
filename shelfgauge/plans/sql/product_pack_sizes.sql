-- uses: sized_products
WITH places AS (
    SELECT product_id, lower(product_name) AS name,
           unnest(range(1, length(product_name) + 1)) AS place
    FROM dim_products),
numbers AS (
    SELECT product_id, place, regexp_extract(name[place:], '^[0-9]+(\.[0-9]+)?') AS number,
           regexp_replace(name[place + length(number):], '^ ', '') AS rest
    FROM places
    WHERE name[place] BETWEEN '0' AND '9' AND NOT regexp_matches(name[:place - 1], '[0-9.,]$')),
named AS (
    SELECT product_id, base_unit, number::DOUBLE * factor AS size
    FROM numbers JOIN unit_factors ON starts_with(rest, unit_text)
    WHERE try_cast(number AS DOUBLE) > 0
      AND NOT regexp_matches(rest[length(unit_text) + 1:], '^[a-z0-9]')
    QUALIFY row_number() OVER (PARTITION BY product_id
                               ORDER BY place DESC, length(unit_text) DESC) = 1)
SELECT product_id, product_name,
       CASE WHEN s.size IS NOT NULL THEN 'columns'
            WHEN n.size IS NOT NULL THEN 'name' ELSE 'none' END AS size_source,
       coalesce(s.base_unit, n.base_unit) AS base_unit, coalesce(s.size, n.size) AS base_quantity
FROM dim_products
LEFT JOIN sized_products s USING (product_id)
LEFT JOIN named n USING (product_id)
