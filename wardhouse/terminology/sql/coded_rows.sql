-- The clinical code of every staged row.
SELECT 'stg_encounter' AS model, type_system AS code_system, type_code AS code, patient_id FROM stg_encounter
UNION ALL SELECT 'stg_condition', condition_code_system, condition_code, patient_id FROM stg_condition
UNION ALL SELECT 'stg_observation', observation_code_system, observation_code, patient_id FROM stg_observation
UNION ALL SELECT 'stg_medication_request', medication_code_system, medication_code, patient_id
FROM stg_medication_request
