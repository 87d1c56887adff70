-- Every resource of every patient bundle, with the bundle's lineage.
SELECT raw_bundle_id, load_id, source_filename, source_system, is_superseded,
       datetime_loaded AS loaded_at, CAST(place - 1 AS INTEGER) AS entry_index,
       r ->> 'resourceType' AS resource_type, r ->> 'id' AS resource_id, r
FROM (
    SELECT * EXCLUDE (entries), generate_subscripts(entries, 1) AS place, unnest(entries) -> 'resource' AS r
    FROM (
        SELECT * EXCLUDE (raw_bundle),
               CASE WHEN json_valid(raw_bundle) THEN json_extract(raw_bundle, '$.entry[*]') END AS entries
        FROM raw_bundles
    )
)
WHERE json_type(r) = 'OBJECT'
