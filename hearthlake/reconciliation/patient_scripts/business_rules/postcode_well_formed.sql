-- A postcode has an outward and an inward part, however it is spaced or cased.
SELECT patient_id, postcode
FROM target
WHERE normalise_code(postcode) NOT RLIKE '^[A-Z]{1,2}[0-9][0-9A-Z]?[0-9][A-Z]{2}$'
