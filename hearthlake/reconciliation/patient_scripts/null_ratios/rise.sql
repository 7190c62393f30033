-- A column's share of nulls does not rise by more than one row in a thousand.
SELECT avg(if(is_source, is_null, NULL)) AS source_ratio, avg(if(is_source, NULL, is_null)) AS target_ratio
FROM (
    SELECT int(${column} IS NULL) AS is_null, true AS is_source FROM source
    UNION ALL
    SELECT int(${column} IS NULL), false FROM target
)
HAVING target_ratio > source_ratio + 0.001
