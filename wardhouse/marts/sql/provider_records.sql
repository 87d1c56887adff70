-- Every Organization and Practitioner resource of the two provider tables.
SELECT kind, r ->> 'id' AS provider_id, r ->> '$.identifier[0].value' AS identifier,
       CASE kind WHEN 'organization' THEN r ->> 'name'
                 ELSE (r ->> '$.name[0].given[0]') || ' ' || (r ->> '$.name[0].family')
       END AS name,
       r ->> '$.address[0].city' AS city, r ->> '$.address[0].state' AS state,
       datetime_loaded AS loaded_at, raw_id, load_id, source_filename, is_superseded, place, r
FROM (
    SELECT * EXCLUDE (entries), generate_subscripts(entries, 1) AS place, unnest(entries) -> 'resource' AS r
    FROM (
        SELECT stage_name AS kind, * EXCLUDE (raw_bundle),
               CASE WHEN json_valid(raw_bundle) THEN json_extract(raw_bundle, '$.entry[*]') END AS entries
        FROM raw_rows
        WHERE stage_name <> 'patient'
    )
)
WHERE (r ->> 'resourceType') = CASE kind WHEN 'organization' THEN 'Organization' ELSE 'Practitioner' END
