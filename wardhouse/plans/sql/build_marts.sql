SELECT model, CASE WHEN model LIKE 'stg%' THEN 'view' ELSE 'table' END AS materialization, row_count, patient_count
FROM (
    SELECT 'stg_patient', count(*), count(DISTINCT patient_id) FROM stg_patient
    UNION ALL SELECT 'stg_encounter', count(*), count(DISTINCT patient_id) FROM stg_encounter
    UNION ALL SELECT 'stg_condition', count(*), count(DISTINCT patient_id) FROM stg_condition
    UNION ALL SELECT 'stg_observation', count(*), count(DISTINCT patient_id) FROM stg_observation
    UNION ALL SELECT 'stg_medication_request', count(*), count(DISTINCT patient_id) FROM stg_medication_request
    UNION ALL SELECT 'dim_patient', count(*), count(DISTINCT patient_id) FROM dim_patient
    UNION ALL SELECT 'fact_encounter', count(*), count(DISTINCT patient_id) FROM fact_encounter
    UNION ALL SELECT 'fact_condition', count(*), count(DISTINCT patient_id) FROM fact_condition
    UNION ALL SELECT 'fact_observation', count(*), count(DISTINCT patient_id) FROM fact_observation
    UNION ALL SELECT 'fact_medication_request', count(*), count(DISTINCT patient_id) FROM fact_medication_request
    UNION ALL SELECT 'cms122_measure', count(*), count(DISTINCT patient_id) FROM cms122_measure
    UNION ALL SELECT 'cms111_measure', count(*), count(DISTINCT patient_id) FROM cms111_measure
) AS counted(model, row_count, patient_count)
