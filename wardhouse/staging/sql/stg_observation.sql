SELECT * EXCLUDE (raw_bundle_id, entry_index, is_superseded) FROM observation_records WHERE NOT is_superseded
