SELECT patient_id, numerator_reason, hba1c_value, phone, last_test_date,
       CAST(DATE '2024-12-31' - last_test_date AS INTEGER) AS days_since_test, last_visit_date, on_treatment
FROM (
    SELECT *,
           (SELECT max(phone) FROM stg_patient p WHERE p.patient_id = m.patient_id) AS phone,
           (SELECT max(effective_local_date) FROM final_hba1c h
            WHERE h.patient_id = m.patient_id AND value_quantity IS NOT NULL AND year(effective_local_date) <= 2024)
               AS last_test_date,
           (SELECT max(encounter_start_local_date) FROM stg_encounter e
            WHERE e.patient_id = m.patient_id AND year(encounter_start_local_date) <= 2024) AS last_visit_date,
           EXISTS (SELECT 1 FROM glucose_prescriptions g WHERE g.patient_id = m.patient_id AND status = 'active')
               AS on_treatment
    FROM (SELECT DISTINCT patient_id, numerator_reason, hba1c_value FROM cms122_measure WHERE in_numerator) m
)
