-- Every Encounter resource, live or not, read into columns, with the reason why staging would drop it.
SELECT raw_bundle_id, entry_index, is_superseded,
       CASE WHEN (r ->> 'status') IS DISTINCT FROM 'finished' THEN 'not_finished'
            WHEN len(json_extract(r, '$.participant[*]')) = 0 THEN 'no_participant'
       END AS drop_reason,
       resource_id AS encounter_id,
       split_part(r ->> '$.subject.reference', 'urn:uuid:', 2) AS patient_id,
       r ->> 'status' AS status,
       r ->> '$.class.code' AS encounter_class_code,
       r ->> '$.class.system' AS encounter_class_system,
       r ->> '$.type[0].coding[0].code' AS type_code,
       r ->> '$.type[0].coding[0].display' AS type_display,
       r ->> '$.type[0].coding[0].system' AS type_system,
       nullif(CAST(r -> '$.type[0].coding' AS VARCHAR), 'null') AS type_codings_json,
       moments['period.start'] AS encounter_start,
       written_days['period.start'] AS encounter_start_local_date,
       moments['period.end'] AS encounter_end,
       CAST(floor(epoch(encounter_end) / 60) - floor(epoch(encounter_start) / 60) AS BIGINT)
           AS encounter_duration_minutes,
       r ->> '$.reasonCode[0].coding[0].code' AS reason_code,
       r ->> '$.reasonCode[0].coding[0].display' AS reason_display,
       r ->> '$.reasonCode[0].coding[0].system' AS reason_system,
       list_max([split_part(p ->> '$.individual.reference', '|', 2) FOR p IN performers]) AS practitioner_npi,
       list_max([p ->> '$.individual.display' FOR p IN performers]) AS practitioner_display,
       split_part(r ->> '$.serviceProvider.reference', '|', 2) AS service_provider_id,
       r ->> '$.serviceProvider.display' AS service_provider_display,
       r ->> '$.location[0].location.display' AS location_display,
       r ->> '$.hospitalization.dischargeDisposition.coding[0].code' AS discharge_disposition_code,
       r ->> '$.hospitalization.dischargeDisposition.coding[0].display' AS discharge_disposition_display,
       r ->> '$.diagnosis[0].condition.reference' AS primary_diagnosis_reference,
       r ->> '$.diagnosis[0].use.coding[0].code' AS primary_diagnosis_use_code,
       encounter_class_code IS NOT DISTINCT FROM 'EMER' AS is_ed_encounter,
       encounter_class_code IS NOT DISTINCT FROM 'IMP' AS is_inpatient_encounter,
       nullif(CAST(r -> 'type' AS VARCHAR), 'null') AS types_json,
       nullif(CAST(r -> 'reasonCode' AS VARCHAR), 'null') AS reason_codes_json,
       nullif(CAST(r -> 'participant' AS VARCHAR), 'null') AS participants_json,
       nullif(CAST(r -> 'location' AS VARCHAR), 'null') AS locations_json,
       nullif(CAST(r -> 'diagnosis' AS VARCHAR), 'null') AS diagnoses_json,
       source_filename, loaded_at
FROM (
    SELECT *,
           [p FOR p IN json_extract(r, '$.participant[*]') IF (p ->> '$.type[0].coding[0].code') = 'PPRF'] AS performers
    FROM typed_resources
    WHERE resource_type = 'Encounter'
)
