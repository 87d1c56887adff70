SELECT raw_bundle_id, entry_index,
       CASE WHEN loaded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 1
            WHEN loaded_at < TIMESTAMPTZ '2025-02-01 00:00:00+00' THEN 2
            WHEN loaded_at < TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 3
            ELSE 4
       END AS batch_number,
       observation_id, patient_id, status, observation_code, effective_datetime, value_quantity
FROM observation_records
WHERE raw_bundle_id NOT IN (SELECT raw_id FROM outdated_rows WHERE stage_name = 'patient')
