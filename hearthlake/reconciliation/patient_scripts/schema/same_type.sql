-- A column has the same type on both sides. No row is read.
SELECT source_type, target_type
FROM (
    SELECT
        (SELECT typeof(first(${column})) FROM source WHERE false) AS source_type,
        (SELECT typeof(first(${column})) FROM target WHERE false) AS target_type
)
WHERE source_type <> target_type
