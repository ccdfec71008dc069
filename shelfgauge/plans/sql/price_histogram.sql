-- uses: shelf
WITH ranged AS (SELECT price, min(price) OVER () AS low, max(price) OVER () AS high FROM shelf),
binned AS (
    SELECT price, if(low = high, 1, least(floor(50 * (price - low) / (high - low)) + 1, 50)) AS bin
    FROM ranged),
bins AS (SELECT low, high, unnest(range(1, 51))::INT AS bin_no
         FROM (SELECT DISTINCT low, high FROM ranged))
SELECT bin_no, low + (bin_no - 1) * (high - low) / 50 AS lower_edge,
       low + bin_no * (high - low) / 50 AS upper_edge, count(price) AS observations
FROM bins LEFT JOIN binned ON bin = bin_no
GROUP BY ALL
