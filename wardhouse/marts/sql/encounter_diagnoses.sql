WITH listed AS (
    SELECT encounter_id, patient_id, CAST(place AS INTEGER) AS diagnosis_number,
           d ->> '$.use.coding[0].code' AS use_code,
           split_part(d ->> '$.condition.reference', 'urn:uuid:', 2) AS condition_id
    FROM (
        SELECT *, generate_subscripts(diagnoses, 1) AS place, unnest(diagnoses) AS d
        FROM (SELECT *, json_extract(diagnoses_json, '$[*]') AS diagnoses FROM stg_encounter)
    )
), newest AS (
    SELECT * FROM stg_condition WHERE patient_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, condition_id
        ORDER BY loaded_at DESC, condition_code DESC NULLS LAST, condition_code_system DESC NULLS LAST,
                 condition_display DESC NULLS LAST
    ) = 1
)
SELECT DISTINCT listed.*, newest.condition_id IS NOT NULL AS is_resolved,
       condition_code, condition_code_system, condition_display
FROM listed LEFT JOIN newest ON newest.patient_id = listed.patient_id AND newest.condition_id = listed.condition_id
