WITH per_load AS (
    SELECT *, to_json([last_name, address_line_1, city, state, postal_code, CAST(is_deceased AS VARCHAR)]) AS tracked
    FROM patient_records
    WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, loaded_at ORDER BY raw_bundle_id DESC, entry_index DESC) = 1
), changes AS (
    SELECT * FROM per_load
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY patient_id ORDER BY loaded_at)
)
SELECT patient_id, CAST(row_number() OVER in_order AS INTEGER) AS version,
       last_name, address_line_1, city, state, postal_code, is_deceased,
       loaded_at AS valid_from, lead(loaded_at) OVER in_order AS valid_to,
       lead(loaded_at) OVER in_order IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY patient_id ORDER BY loaded_at)
