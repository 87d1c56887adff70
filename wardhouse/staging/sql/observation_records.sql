-- Every Observation resource, live or not, read into columns.
SELECT raw_bundle_id, entry_index, is_superseded,
       resource_id AS observation_id,
       split_part(r ->> '$.subject.reference', 'urn:uuid:', 2) AS patient_id,
       split_part(r ->> '$.encounter.reference', 'urn:uuid:', 2) AS encounter_id,
       r ->> 'status' AS status,
       r ->> '$.code.coding[0].code' AS observation_code,
       r ->> '$.code.coding[0].display' AS observation_display,
       r ->> '$.code.coding[0].system' AS observation_code_system,
       r ->> '$.code.text' AS observation_text,
       nullif(CAST(r -> '$.code.coding' AS VARCHAR), 'null') AS observation_codings_json,
       r ->> '$.category[0].coding[0].code' AS category_code,
       r ->> '$.category[0].coding[0].display' AS category_display,
       coalesce(moments['effectiveDateTime'], moments['effectivePeriod.start']) AS effective_datetime,
       coalesce(written_days['effectiveDateTime'], written_days['effectivePeriod.start']) AS effective_local_date,
       moments['issued'] AS issued_datetime,
       amounts['valueQuantity.value'] AS value_quantity,
       r ->> '$.valueQuantity.unit' AS value_unit,
       r ->> '$.valueQuantity.system' AS value_unit_system,
       r ->> '$.valueQuantity.code' AS value_unit_code,
       r ->> '$.valueCodeableConcept.coding[0].code' AS value_concept_code,
       r ->> '$.valueCodeableConcept.coding[0].display' AS value_concept_display,
       r ->> '$.valueCodeableConcept.coding[0].system' AS value_concept_system,
       r ->> 'valueString' AS value_string,
       r ->> '$.dataAbsentReason.coding[0].code' AS data_absent_reason_code,
       r ->> '$.dataAbsentReason.coding[0].display' AS data_absent_reason_display,
       r ->> '$.interpretation[0].coding[0].code' AS interpretation_code,
       r ->> '$.interpretation[0].coding[0].display' AS interpretation_display,
       amounts['referenceRange[0].low.value'] AS reference_range_low,
       amounts['referenceRange[0].high.value'] AS reference_range_high,
       (observation_code_system = 'http://lab.codes.example'
        AND observation_code IN ('4548-4', '17856-6', '59261-8')) IS TRUE AS is_hba1c,
       source_filename, loaded_at
FROM typed_resources
WHERE resource_type = 'Observation'
