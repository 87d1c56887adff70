SELECT value_set_oid, model, value_set_name,
       count(code) AS row_count, count(DISTINCT patient_id) FILTER (patient_id <> '') AS patient_count
FROM (
    SELECT value_set_oid, min(value_set_name) AS value_set_name,
           unnest(['stg_encounter', 'stg_condition', 'stg_observation', 'stg_medication_request']) AS model
    FROM ref_value_sets
    GROUP BY value_set_oid
)
LEFT JOIN (SELECT * FROM coded_rows JOIN value_set_members USING (code_system, code)) USING (value_set_oid, model)
GROUP BY ALL
