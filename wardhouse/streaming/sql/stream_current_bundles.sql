SELECT *, count(*) OVER (PARTITION BY patient_id) AS bundles_seen,
       min(loaded_at) OVER (PARTITION BY patient_id) AS first_loaded_at
FROM (
    SELECT DISTINCT resource_id AS patient_id, raw_bundle_id, load_id, source_filename, loaded_at
    FROM bundle_resources
    WHERE resource_type = 'Patient' AND resource_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY loaded_at DESC, raw_bundle_id DESC) = 1
