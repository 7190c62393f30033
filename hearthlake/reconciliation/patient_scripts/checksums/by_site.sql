-- Within each site a column holds the same values, equally often, on both sides.
SELECT site_code
FROM (
    SELECT site_code, CAST(xxhash64(${column}) AS DECIMAL(20, 0)) AS digest FROM source
    UNION ALL
    SELECT site_code, -CAST(xxhash64(${column}) AS DECIMAL(20, 0)) FROM target
)
GROUP BY site_code
HAVING sum(digest) <> 0
