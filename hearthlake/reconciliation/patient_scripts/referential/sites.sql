-- The target knows no site that the source lacks, and has every site of the source.
SELECT site_code, if(bool_and(is_source), 'MISSING_IN_TARGET', 'MISSING_IN_SOURCE') AS defect_type
FROM (SELECT site_code, true AS is_source FROM source UNION ALL SELECT site_code, false FROM target)
WHERE site_code IS NOT NULL
GROUP BY site_code
HAVING bool_and(is_source) = bool_or(is_source)
