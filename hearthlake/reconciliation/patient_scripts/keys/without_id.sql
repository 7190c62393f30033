-- Every migrated patient has an id.
SELECT site_code, count(*) AS patients FROM target WHERE patient_id IS NULL GROUP BY site_code
