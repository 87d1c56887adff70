WITH classified AS (
    SELECT raw_bundle_id, entry_index, resource_type,
           CASE WHEN target IS NULL THEN 'missing'
                WHEN target LIKE 'urn:uuid:%' THEN 'uuid'
                WHEN target LIKE 'Patient/%' THEN 'relative'
                WHEN (target LIKE 'http://%' OR target LIKE 'https://%') AND target LIKE '%/Patient/%' THEN 'absolute'
                ELSE 'other'
           END AS reference_form,
           CASE WHEN reference_form = 'uuid' THEN target[10:]
                WHEN reference_form IN ('relative', 'absolute') THEN segments[list_position(segments, 'Patient') + 1]
           END AS patient_id
    FROM (SELECT *, r ->> '$.subject.reference' AS target, string_split(target, '/') AS segments FROM bundle_resources)
    WHERE NOT is_superseded AND resource_type IN ('Encounter', 'Condition', 'Observation', 'MedicationRequest')
)
SELECT *, EXISTS (
    SELECT 1 FROM bundle_resources p
    WHERE p.resource_type = 'Patient' AND NOT p.is_superseded AND p.resource_id = classified.patient_id
) AS resolved
FROM classified
