-- The migration moves no patient to another site.
SELECT
    patient_id,
    first(site_code) FILTER (WHERE is_source) AS source_site,
    first(site_code) FILTER (WHERE NOT is_source) AS target_site
FROM (
    SELECT patient_id, site_code, true AS is_source FROM source
    UNION ALL
    SELECT patient_id, site_code, false FROM target
)
WHERE patient_id IS NOT NULL
GROUP BY patient_id
HAVING count_if(is_source) = 1 AND count_if(NOT is_source) = 1 AND source_site IS DISTINCT FROM target_site
