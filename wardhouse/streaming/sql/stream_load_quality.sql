SELECT *, empty_bundles = 0 AND null_patient_count = 0 AND implausible_count = 0 AS passed
FROM (
    SELECT b.load_id, count(DISTINCT raw_bundle_id) AS bundle_count, count(e.load_id) AS empty_bundles,
           count(entry_index) AS observation_count, count(entry_index) - count(patient_id) AS null_patient_count,
           count(*) FILTER (observation_code = '4548-4' AND (value_quantity < 3 OR value_quantity > 20))
               AS implausible_count
    FROM raw_bundles b
    LEFT JOIN empty_bundles e USING (raw_bundle_id)
    LEFT JOIN observation_records USING (raw_bundle_id)
    GROUP BY b.load_id
)
