-- Respelling aside, the migration changes no patient's postcode.
SELECT patient_id, max(if(is_source, code, NULL)) AS source_postcode, max(if(is_source, NULL, code)) AS target_postcode
FROM (
    SELECT patient_id, normalise_code(postcode) AS code, true AS is_source FROM source
    UNION ALL
    SELECT patient_id, normalise_code(postcode), false FROM target
)
WHERE patient_id IS NOT NULL
GROUP BY patient_id
HAVING count_if(is_source) = 1 AND count_if(NOT is_source) = 1 AND source_postcode IS DISTINCT FROM target_postcode
