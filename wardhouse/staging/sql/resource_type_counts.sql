SELECT resource_type,
       count(*) AS resource_count,
       count(DISTINCT raw_bundle_id) AS bundle_count,
       count(*) FILTER (NOT is_superseded) AS live_resource_count,
       count(DISTINCT resource_id) FILTER (NOT is_superseded) AS live_distinct_ids
FROM bundle_resources
GROUP BY resource_type
