-- Every raw row that a later load outdates, flagged or not, with the first such load.
WITH about AS (
    SELECT 'patient' AS stage_name, raw_bundle_id AS raw_id, source_filename, load_id, loaded_at, is_superseded,
           resource_id
    FROM bundle_resources
    WHERE resource_type = 'Patient'
    UNION ALL
    SELECT kind, raw_id, source_filename, load_id, loaded_at, is_superseded, provider_id FROM provider_records
)
SELECT earlier.stage_name, earlier.raw_id, earlier.source_filename, earlier.load_id, earlier.is_superseded,
       first(later.load_id ORDER BY later.loaded_at, later.load_id) AS superseded_by_load_id
FROM about earlier
JOIN about later
    ON later.stage_name = earlier.stage_name AND later.resource_id = earlier.resource_id
    AND later.load_id <> earlier.load_id AND later.loaded_at > earlier.loaded_at
GROUP BY ALL
