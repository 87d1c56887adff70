WITH RECURSIVE people AS (
    SELECT resource_id AS patient_id, source_system, r
    FROM bundle_resources
    WHERE resource_type = 'Patient' AND resource_id IS NOT NULL AND NOT is_superseded
), held AS (
    SELECT DISTINCT patient_id, i ->> 'system' AS id_system, i ->> 'value' AS id_value
    FROM (SELECT patient_id, unnest(json_extract(r, '$.identifier[*]')) AS i FROM people)
    WHERE id_value NOT IN ('', 'UNKNOWN')
), reachable(patient_id, other_id) AS (
    SELECT patient_id, patient_id FROM people
    UNION
    SELECT reachable.patient_id, b.patient_id
    FROM reachable
    JOIN held a ON a.patient_id = other_id
    JOIN held b ON b.id_system = a.id_system AND b.id_value = a.id_value
), resolved AS (
    SELECT patient_id, min(other_id) AS global_patient_id FROM reachable GROUP BY patient_id
)
SELECT DISTINCT patient_id, global_patient_id,
       count(DISTINCT patient_id) OVER (PARTITION BY global_patient_id) AS record_count,
       count(DISTINCT source_system) OVER (PARTITION BY global_patient_id) AS source_count
FROM resolved JOIN people USING (patient_id)
