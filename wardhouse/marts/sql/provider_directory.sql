SELECT kind, provider_id, identifier, name, city, state, loaded_at,
       bool_or(NOT is_superseded) OVER (PARTITION BY kind, provider_id) AS in_live_document
FROM provider_records
WHERE provider_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, provider_id ORDER BY loaded_at DESC, raw_id DESC, place DESC) = 1
