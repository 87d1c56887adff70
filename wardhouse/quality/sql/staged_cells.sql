-- One row per staged row and checked or referring column, with its value as text.
SELECT 'stg_patient' AS model, unnest(['patient_id', 'source_filename', 'birth_date', 'gender']) AS column_name,
       unnest([patient_id, source_filename, CAST(birth_date AS VARCHAR), gender]) AS cell, source_filename, loaded_at
FROM stg_patient
UNION ALL
SELECT 'stg_encounter',
       unnest(['encounter_id', 'patient_id', 'status', 'encounter_class_code', 'encounter_start',
               'service_provider_id', 'practitioner_npi']),
       unnest([encounter_id, patient_id, status, encounter_class_code, CAST(encounter_start AS VARCHAR),
               service_provider_id, practitioner_npi]),
       source_filename, loaded_at
FROM stg_encounter
UNION ALL
SELECT 'stg_condition', unnest(['condition_id', 'patient_id', 'encounter_id', 'clinical_status', 'verification_status']),
       unnest([condition_id, patient_id, encounter_id, clinical_status, verification_status]), source_filename, loaded_at
FROM stg_condition
UNION ALL
SELECT 'stg_observation', unnest(['observation_id', 'patient_id', 'encounter_id', 'status']),
       unnest([observation_id, patient_id, encounter_id, status]), source_filename, loaded_at
FROM stg_observation
UNION ALL
SELECT 'stg_medication_request', unnest(['medication_request_id', 'patient_id', 'encounter_id', 'status', 'requester_npi']),
       unnest([medication_request_id, patient_id, encounter_id, status, requester_npi]), source_filename, loaded_at
FROM stg_medication_request
