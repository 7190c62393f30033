-- No postcode has slipped into the gender column, and no gender code into the postcode column.
SELECT patient_id, gender, postcode FROM target WHERE gender RLIKE '[0-9]' OR length(normalise_code(postcode)) = 1
