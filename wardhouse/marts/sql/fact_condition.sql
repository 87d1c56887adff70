SELECT c.*, birth_date, gender, race, ethnicity, is_diabetic
FROM stg_condition c LEFT JOIN dim_patient p ON p.patient_id = c.patient_id
