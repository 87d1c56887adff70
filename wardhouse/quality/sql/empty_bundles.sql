SELECT raw_bundle_id, load_id, source_system, source_filename, file_row_number
FROM raw_bundles
WHERE CASE WHEN json_valid(raw_bundle) THEN len(json_extract(raw_bundle, '$.entry[*]')) = 0 ELSE true END
