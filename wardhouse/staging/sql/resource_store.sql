SELECT raw_bundle_id, entry_index, resource_type, resource_id,
       CASE WHEN resource_type = 'Patient' THEN resource_id
            ELSE split_part(coalesce(r ->> '$.subject.reference', r ->> '$.patient.reference'), 'urn:uuid:', 2)
       END AS patient_id,
       is_superseded, source_filename, loaded_at
FROM bundle_resources
