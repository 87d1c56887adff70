SELECT * EXCLUDE (source_filename, loaded_at),
       EXISTS (SELECT 1 FROM diabetes_diagnoses d WHERE d.patient_id = p.patient_id) AS is_diabetic,
       source_filename, loaded_at
FROM stg_patient p
