SELECT e.*, birth_date, gender, race, ethnicity, is_diabetic, is_deceased,
       CAST(year(encounter_start_local_date) - year(birth_date) AS INTEGER) AS age_at_encounter
FROM stg_encounter e LEFT JOIN dim_patient p ON p.patient_id = e.patient_id
