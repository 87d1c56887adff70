WITH visits AS (SELECT * FROM stg_encounter WHERE year(encounter_start_local_date) = 2024),
     results AS (SELECT * FROM stg_observation WHERE year(effective_local_date) = 2024)
SELECT id AS patient_id, is_diabetic,
       (SELECT count(DISTINCT encounter_id) FROM visits t WHERE t.patient_id = id) AS encounters,
       (SELECT count(DISTINCT encounter_id) FROM visits t WHERE t.patient_id = id AND is_ed_encounter) AS ed_encounters,
       (SELECT count(DISTINCT encounter_id) FROM visits t WHERE t.patient_id = id AND is_inpatient_encounter)
           AS inpatient_stays,
       (SELECT count(DISTINCT observation_id) FROM results t WHERE t.patient_id = id) AS observations,
       (SELECT count(DISTINCT observation_id) FROM results t
        WHERE t.patient_id = id AND (value_quantity < reference_range_low OR value_quantity > reference_range_high))
           AS out_of_range_results,
       (SELECT count(DISTINCT condition_id) FROM stg_condition t WHERE t.patient_id = id AND is_active_confirmed)
           AS active_conditions,
       (SELECT count(DISTINCT medication_request_id) FROM stg_medication_request t
        WHERE t.patient_id = id AND status = 'active') AS active_prescriptions,
       (SELECT max(encounter_start) FROM stg_encounter t WHERE t.patient_id = id) AS last_encounter_start
FROM (SELECT DISTINCT patient_id AS id, is_diabetic FROM dim_patient WHERE patient_id IS NOT NULL)
