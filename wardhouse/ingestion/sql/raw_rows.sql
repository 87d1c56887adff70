-- The rows of all three raw tables.
SELECT 'patient' AS stage_name, raw_bundle_id AS raw_id, * EXCLUDE (raw_bundle_id) FROM raw_bundles
UNION ALL SELECT 'organization', * FROM raw_organizations
UNION ALL SELECT 'practitioner', * FROM raw_practitioners
