-- No patient is in the target twice.
SELECT patient_id, count(*) AS copies FROM target WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING copies > 1
