SELECT o.* EXCLUDE (is_hba1c), birth_date, gender, is_diabetic
FROM stg_observation o LEFT JOIN dim_patient p ON p.patient_id = o.patient_id
