SELECT * EXCLUDE (raw_bundle_id, entry_index, is_superseded) FROM condition_records WHERE NOT is_superseded
