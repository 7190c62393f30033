-- Every site has as many rows in the target as in the source.
SELECT site_code, count_if(is_source) AS source_rows, count_if(NOT is_source) AS target_rows
FROM (SELECT site_code, true AS is_source FROM source UNION ALL SELECT site_code, false FROM target)
GROUP BY site_code
HAVING source_rows <> target_rows
