-- Every Patient resource, live or not, read into columns, with the reason why staging would drop it.
SELECT raw_bundle_id, entry_index, is_superseded, source_system,
       CASE WHEN len(record_ids) = 0 THEN 'no_mr_identifier'
            WHEN len(json_extract(r, '$.extension[*].extension[*]')) = 0 THEN 'no_nested_extension'
            WHEN len(geo) = 0 THEN 'no_geolocation'
            WHEN len(json_extract(r, '$.telecom[*]')) = 0 THEN 'no_telecom'
       END AS drop_reason,
       [i ->> 'value' FOR i IN record_ids] AS record_numbers,
       resource_id AS patient_id,
       r ->> '$.name[0].given[0]' AS first_name,
       r ->> '$.name[0].family' AS last_name,
       r ->> '$.name[0].prefix[0]' AS name_prefix,
       written_days['birthDate'] AS birth_date,
       r ->> 'gender' AS gender,
       list_max([e ->> 'valueCode' FOR e IN outer_parts IF contains(e ->> 'url', 'us-core-birthsex')]) AS birth_sex,
       list_max([e ->> 'valueString' FOR e IN race_parts IF (e ->> 'url') = 'text']) AS race,
       list_max([e ->> 'valueString' FOR e IN ethnicity_parts IF (e ->> 'url') = 'text']) AS ethnicity,
       r ->> '$.communication[0].language.coding[0].code' AS primary_language_code,
       r ->> '$.maritalStatus.coding[0].code' AS marital_status_code,
       r ->> '$.maritalStatus.coding[0].display' AS marital_status_display,
       (r ->> 'deceasedDateTime') IS NOT NULL OR coalesce((r ->> 'deceasedBoolean') = 'true', false) AS is_deceased,
       moments['deceasedDateTime'] AS deceased_datetime,
       CASE r ->> 'multipleBirthBoolean' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_multiple_birth,
       r ->> '$.address[0].line[0]' AS address_line_1,
       r ->> '$.address[0].city' AS city,
       r ->> '$.address[0].state' AS state,
       r ->> '$.address[0].postalCode' AS postal_code,
       r ->> '$.address[0].country' AS country,
       list_max([try_cast(e ->> 'valueDecimal' AS DOUBLE) FOR e IN geo IF (e ->> 'url') = 'latitude']) AS latitude,
       list_max([try_cast(e ->> 'valueDecimal' AS DOUBLE) FOR e IN geo IF (e ->> 'url') = 'longitude']) AS longitude,
       list_max([t ->> 'value' FOR t IN json_extract(r, '$.telecom[*]') IF (t ->> 'system') = 'phone']) AS phone,
       r ->> '$.meta.profile[0]' AS fhir_profile,
       nullif(CAST(r -> 'identifier' AS VARCHAR), 'null') AS identifiers_json,
       source_filename, loaded_at
FROM (
    SELECT *,
           json_extract(r, '$.extension[*]') AS outer_parts,
           [i FOR i IN json_extract(r, '$.identifier[*]') IF (i ->> '$.type.coding[0].code') = 'MR'] AS record_ids,
           flatten([json_extract(e, '$.extension[*]') FOR e IN json_extract(r, '$.extension[*]')
                    IF contains(e ->> 'url', 'us-core-race')]) AS race_parts,
           flatten([json_extract(e, '$.extension[*]') FOR e IN json_extract(r, '$.extension[*]')
                    IF contains(e ->> 'url', 'us-core-ethnicity')]) AS ethnicity_parts,
           flatten([json_extract(e, '$.extension[*]') FOR e IN json_extract(r, '$.address[0].extension[*]')
                    IF contains(e ->> 'url', 'geolocation')]) AS geo
    FROM typed_resources
    WHERE resource_type = 'Patient'
)
