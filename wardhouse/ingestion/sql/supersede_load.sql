WITH brought AS (
    SELECT DISTINCT stage_name, resource ->> '$.id' AS subject_id
    FROM (
        SELECT stage_name,
               unnest(json_extract(CASE WHEN reason IS NULL THEN body END, '$.entry[*].resource')) AS resource
        FROM new_documents
    )
    WHERE (resource ->> '$.resourceType') = upper(stage_name[1]) || stage_name[2:]
), stored AS (
    SELECT 'patient' AS stage_name, raw_bundle_id AS raw_id, source_filename, load_id, is_superseded,
           resource_id AS subject_id
    FROM bundle_resources
    WHERE resource_type = 'Patient'
    UNION ALL
    SELECT kind, raw_id, source_filename, load_id, is_superseded, provider_id FROM provider_records
)
SELECT stage_name, raw_id, source_filename, load_id, count(DISTINCT subject_id) AS shared_ids
FROM stored JOIN brought USING (stage_name, subject_id)
WHERE NOT is_superseded
GROUP BY ALL
