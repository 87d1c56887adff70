-- Every resource with its typed values, looked up by path.
SELECT *
FROM bundle_resources
LEFT JOIN (
    SELECT raw_bundle_id, entry_index,
           map_from_entries(list((path, moment))) AS moments,
           map_from_entries(list((path, written_day))) AS written_days,
           map_from_entries(list((path, amount))) AS amounts
    FROM typed_values
    GROUP BY ALL
) USING (raw_bundle_id, entry_index)
