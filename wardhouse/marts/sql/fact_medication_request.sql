SELECT m.*, birth_date, gender, is_diabetic
FROM stg_medication_request m LEFT JOIN dim_patient p ON p.patient_id = m.patient_id
