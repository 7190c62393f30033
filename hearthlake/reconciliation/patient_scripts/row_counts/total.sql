-- The target has as many rows as the source.
SELECT count_if(is_source) AS source_rows, count_if(NOT is_source) AS target_rows
FROM (SELECT true AS is_source FROM source UNION ALL SELECT false FROM target)
HAVING source_rows <> target_rows
