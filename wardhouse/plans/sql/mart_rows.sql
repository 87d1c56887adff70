-- Every row of the seven marts, as JSON.
SELECT 'dim_patient' AS model, to_json(t) AS mart_row FROM dim_patient t
UNION ALL SELECT 'fact_encounter', to_json(t) FROM fact_encounter t
UNION ALL SELECT 'fact_condition', to_json(t) FROM fact_condition t
UNION ALL SELECT 'fact_observation', to_json(t) FROM fact_observation t
UNION ALL SELECT 'fact_medication_request', to_json(t) FROM fact_medication_request t
UNION ALL SELECT 'cms122_measure', to_json(t) FROM cms122_measure t
UNION ALL SELECT 'cms111_measure', to_json(t) FROM cms111_measure t
