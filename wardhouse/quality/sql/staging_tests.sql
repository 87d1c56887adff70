WITH declared(model, column_name, tests, accepted) AS (VALUES
    ('stg_patient', 'patient_id', 'unique:error not_null:error', NULL),
    ('stg_patient', 'source_filename', 'not_null:error', NULL),
    ('stg_patient', 'birth_date', 'not_null:warn', NULL),
    ('stg_patient', 'gender', 'accepted_values:warn', 'male,female,other,unknown'),
    ('stg_encounter', 'encounter_id', 'unique:error not_null:error', NULL),
    ('stg_encounter', 'patient_id', 'not_null:error relationships:warn', NULL),
    ('stg_encounter', 'status', 'not_null:error accepted_values:warn',
     'finished,in-progress,cancelled,entered-in-error,planned,arrived,triaged,onleave,unknown'),
    ('stg_encounter', 'encounter_class_code', 'not_null:warn accepted_values:warn',
     'AMB,EMER,IMP,OBSENC,VR,HH,PRENC,EMER '),
    ('stg_encounter', 'encounter_start', 'not_null:warn', NULL),
    ('stg_condition', 'condition_id', 'unique:error not_null:error', NULL),
    ('stg_condition', 'patient_id', 'not_null:error relationships:warn', NULL),
    ('stg_condition', 'clinical_status', 'accepted_values:warn', 'active,recurrence,relapse,inactive,remission,resolved'),
    ('stg_condition', 'verification_status', 'accepted_values:warn',
     'unconfirmed,provisional,differential,confirmed,refuted,entered-in-error'),
    ('stg_observation', 'observation_id', 'unique:error not_null:error', NULL),
    ('stg_observation', 'patient_id', 'not_null:error relationships:warn', NULL),
    ('stg_observation', 'status', 'accepted_values:warn',
     'registered,preliminary,final,amended,corrected,cancelled,entered-in-error,unknown'),
    ('stg_medication_request', 'medication_request_id', 'unique:error not_null:error', NULL),
    ('stg_medication_request', 'patient_id', 'not_null:error relationships:warn', NULL),
    ('stg_medication_request', 'status', 'accepted_values:warn',
     'active,on-hold,cancelled,completed,entered-in-error,stopped,draft,unknown')
), counted AS (
    SELECT model, column_name, tests,
           count(*) FILTER (cell IS NOT NULL AND n > 1) AS repeated,
           sum(n) FILTER (cell IS NULL) AS missing,
           count(*) FILTER (NOT list_contains(string_split(accepted, ','), cell)) AS unexpected,
           sum(n) FILTER (cell IS NOT NULL AND patient_id IS NULL) AS orphaned
    FROM declared
    LEFT JOIN (SELECT model, column_name, cell, count(*) AS n FROM staged_cells GROUP BY ALL) USING (model, column_name)
    LEFT JOIN (SELECT DISTINCT patient_id FROM stg_patient) ON patient_id = cell
    GROUP BY ALL
)
SELECT model, column_name, split_part(one, ':', 1) AS test, split_part(one, ':', 2) AS severity,
       CAST(coalesce(CASE test WHEN 'unique' THEN repeated WHEN 'not_null' THEN missing
                               WHEN 'accepted_values' THEN unexpected ELSE orphaned END, 0) AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'error' THEN 'fail' ELSE 'warn' END AS status
FROM (SELECT *, unnest(string_split(tests, ' ')) AS one FROM counted)
