SELECT raw_bundle_id, entry_index, 'Patient' AS resource_type, patient_id AS resource_id, drop_reason AS reason
FROM patient_records
WHERE NOT is_superseded AND drop_reason IS NOT NULL
UNION ALL
SELECT raw_bundle_id, entry_index, 'Encounter', encounter_id, drop_reason
FROM encounter_records
WHERE NOT is_superseded AND drop_reason IS NOT NULL
