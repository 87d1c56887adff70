SELECT DISTINCT * EXCLUDE (raw_bundle_id, entry_index, is_superseded, drop_reason)
FROM encounter_records
WHERE NOT is_superseded AND drop_reason IS NULL
