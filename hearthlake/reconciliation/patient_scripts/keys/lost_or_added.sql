-- Every patient is on both sides.
SELECT patient_id, if(bool_and(is_source), 'MISSING_IN_TARGET', 'MISSING_IN_SOURCE') AS defect_type
FROM (SELECT patient_id, true AS is_source FROM source UNION ALL SELECT patient_id, false FROM target)
WHERE patient_id IS NOT NULL
GROUP BY patient_id
HAVING bool_and(is_source) = bool_or(is_source)
