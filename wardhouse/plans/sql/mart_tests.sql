WITH declared(model, column_name, tests, accepted) AS (VALUES
    ('dim_patient', 'patient_id', 'unique:error not_null:error', NULL),
    ('dim_patient', 'is_diabetic', 'not_null:error accepted_values:error', 'true,false'),
    ('dim_patient', 'birth_date', 'not_null:warn', NULL),
    ('fact_encounter', 'encounter_id', 'unique:error not_null:error', NULL),
    ('fact_encounter', 'patient_id', 'not_null:error relationships:warn', NULL),
    ('fact_encounter', 'is_ed_encounter', 'not_null:error accepted_values:error', 'true,false'),
    ('fact_encounter', 'is_inpatient_encounter', 'not_null:error accepted_values:error', 'true,false'),
    ('fact_encounter', 'encounter_start', 'not_null:warn', NULL),
    ('fact_condition', 'condition_id', 'unique:error not_null:error', NULL),
    ('fact_condition', 'patient_id', 'not_null:error relationships:warn', NULL),
    ('fact_condition', 'is_active_confirmed', 'not_null:error accepted_values:error', 'true,false'),
    ('fact_observation', 'observation_id', 'unique:error not_null:error', NULL),
    ('fact_observation', 'patient_id', 'not_null:error relationships:warn', NULL),
    ('fact_medication_request', 'medication_request_id', 'unique:error not_null:error', NULL),
    ('fact_medication_request', 'patient_id', 'not_null:error relationships:warn', NULL),
    ('cms122_measure', 'patient_id', 'unique:error not_null:error', NULL),
    ('cms122_measure', 'in_numerator', 'not_null:error accepted_values:error', 'true,false'),
    ('cms122_measure', 'in_denominator', 'not_null:error accepted_values:error', 'true'),
    ('cms122_measure', 'measure_result', 'not_null:error accepted_values:error', 'CONTROLLED,POOR_CONTROL'),
    ('cms111_measure', 'ed_encounter_id', 'unique:error not_null:error', NULL),
    ('cms111_measure', 'patient_id', 'not_null:error', NULL),
    ('cms111_measure', 'ed_time_minutes', 'not_null:warn', NULL)
), cells AS (
    SELECT model, column_name, json_extract_string(mart_row, '$.' || column_name) AS cell, count(*) AS n
    FROM mart_rows JOIN declared USING (model)
    GROUP BY ALL
), counted AS (
    SELECT model, column_name, tests,
           count(*) FILTER (cell IS NOT NULL AND n > 1) AS repeated,
           sum(n) FILTER (cell IS NULL) AS missing,
           count(*) FILTER (NOT list_contains(string_split(accepted, ','), cell)) AS unexpected,
           sum(n) FILTER (cell IS NOT NULL AND patient_id IS NULL) AS orphaned
    FROM declared
    LEFT JOIN cells USING (model, column_name)
    LEFT JOIN (SELECT DISTINCT patient_id FROM dim_patient) ON patient_id = cell
    GROUP BY ALL
)
SELECT model, column_name, split_part(one, ':', 1) AS test, split_part(one, ':', 2) AS severity,
       CAST(coalesce(CASE test WHEN 'unique' THEN repeated WHEN 'not_null' THEN missing
                               WHEN 'accepted_values' THEN unexpected ELSE orphaned END, 0) AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'error' THEN 'fail' ELSE 'warn' END AS status
FROM (SELECT *, unnest(string_split(tests, ' ')) AS one FROM counted)
