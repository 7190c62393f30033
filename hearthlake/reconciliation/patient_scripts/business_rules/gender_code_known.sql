-- A gender is one of the register's codes, however it is spaced or cased.
SELECT patient_id, gender FROM target WHERE normalise_code(gender) NOT IN ('F', 'M', 'U', 'X')
