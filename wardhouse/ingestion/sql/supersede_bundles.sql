SELECT * EXCLUDE (is_superseded) FROM outdated_rows WHERE NOT is_superseded
