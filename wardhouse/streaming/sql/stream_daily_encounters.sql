SELECT encounter_start_local_date AS visit_date, coalesce(service_provider_id, '(none)') AS facility_id,
       coalesce(encounter_class_code, '(none)') AS class_code, count(DISTINCT encounter_id) AS encounter_count
FROM encounter_records
WHERE drop_reason IS NULL AND encounter_id IS NOT NULL AND encounter_start IS NOT NULL
GROUP BY ALL
