-- Every Condition resource, live or not, read into columns.
SELECT raw_bundle_id, entry_index, is_superseded,
       resource_id AS condition_id,
       split_part(r ->> '$.subject.reference', 'urn:uuid:', 2) AS patient_id,
       r ->> '$.clinicalStatus.coding[0].code' AS clinical_status,
       r ->> '$.verificationStatus.coding[0].code' AS verification_status,
       r ->> '$.code.coding[0].code' AS condition_code,
       r ->> '$.code.coding[0].display' AS condition_display,
       r ->> '$.code.coding[0].system' AS condition_code_system,
       r ->> '$.code.text' AS condition_text,
       nullif(CAST(r -> '$.code.coding' AS VARCHAR), 'null') AS condition_codings_json,
       coalesce(moments['onsetDateTime'], moments['onsetPeriod.start']) AS onset_datetime,
       coalesce(moments['abatementDateTime'], moments['abatementPeriod.start']) AS abatement_datetime,
       moments['recordedDate'] AS recorded_date,
       r ->> '$.category[0].coding[0].code' AS category_code,
       r ->> '$.category[0].coding[0].display' AS category_display,
       split_part(r ->> '$.encounter.reference', 'urn:uuid:', 2) AS encounter_id,
       (verification_status = 'confirmed' AND clinical_status IN ('active', 'recurrence', 'relapse')) IS TRUE
           AS is_active_confirmed,
       condition_codings_json AS codings_json,
       nullif(CAST(r -> 'category' AS VARCHAR), 'null') AS categories_json,
       source_filename, loaded_at
FROM typed_resources
WHERE resource_type = 'Condition'
