SELECT resource_id AS procedure_id,
       split_part(r ->> '$.subject.reference', 'urn:uuid:', 2) AS patient_id,
       split_part(r ->> '$.encounter.reference', 'urn:uuid:', 2) AS encounter_id,
       r ->> 'status' AS status,
       r ->> '$.code.coding[0].code' AS procedure_code,
       r ->> '$.code.coding[0].display' AS procedure_display,
       r ->> '$.code.coding[0].system' AS procedure_code_system,
       coalesce(moments['performedDateTime'], moments['performedPeriod.start']) AS performed_start,
       coalesce(written_days['performedDateTime'], written_days['performedPeriod.start']) AS performed_local_date,
       moments['performedPeriod.end'] AS performed_end,
       source_filename, loaded_at
FROM typed_resources
WHERE resource_type = 'Procedure' AND NOT is_superseded
