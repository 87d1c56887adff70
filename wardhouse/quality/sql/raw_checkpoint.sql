SELECT *, bool_and(success) OVER () AS checkpoint_success
FROM (
    SELECT 'row_count' AS check_name, count(*) AS observed, count(*) BETWEEN 1000 AND 40000 AS success FROM raw_bundles
    UNION ALL
    SELECT 'raw_bundle_not_null', count(*), count(*) = 0 FROM raw_bundles WHERE raw_bundle IS NULL
    UNION ALL
    SELECT 'raw_bundle_id_unique', count(*), count(*) = 0
    FROM (SELECT 1 FROM raw_bundles QUALIFY count(*) OVER (PARTITION BY raw_bundle_id) > 1)
    UNION ALL
    SELECT 'entry_not_empty', count(*), count(*) = 0 FROM empty_bundles
)
