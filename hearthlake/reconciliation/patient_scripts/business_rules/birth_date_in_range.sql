-- A date of birth is neither the placeholder 1900-01-01 or earlier, nor after the migration.
SELECT patient_id, dob FROM target WHERE dob <= DATE '1900-01-01' OR dob > (SELECT released_on FROM release)
