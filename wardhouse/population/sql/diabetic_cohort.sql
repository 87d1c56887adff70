SELECT patient_id, count(DISTINCT condition_id) AS condition_count, min(onset_datetime) AS first_onset,
       list_sort(list(DISTINCT condition_code)) AS codes,
       (patient_id IN (SELECT patient_id FROM stg_patient)) IS TRUE AS is_staged
FROM diabetes_diagnoses
WHERE patient_id IS NOT NULL
GROUP BY patient_id
