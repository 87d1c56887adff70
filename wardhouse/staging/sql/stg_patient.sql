SELECT DISTINCT *
FROM (
    SELECT patient_id, unnest(record_numbers) AS medical_record_number,
           * EXCLUDE (raw_bundle_id, entry_index, is_superseded, source_system, drop_reason, record_numbers, patient_id)
    FROM patient_records
    WHERE NOT is_superseded AND drop_reason IS NULL
)
