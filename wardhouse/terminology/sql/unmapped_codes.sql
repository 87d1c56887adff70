SELECT model, coalesce(c.code_system, '(none)') AS code_system, code,
       CASE WHEN NOT EXISTS (SELECT 1 FROM ref_code_system_map WHERE fhir_uri = c.code_system) THEN 'unknown_system'
            WHEN EXISTS (SELECT 1 FROM ref_value_sets v WHERE v.code = c.code) THEN 'other_system'
            ELSE 'unknown_code'
       END AS reason,
       row_count, patient_count
FROM (
    SELECT model, code_system, code,
           count(*) AS row_count, count(DISTINCT patient_id) FILTER (patient_id <> '') AS patient_count
    FROM coded_rows ANTI JOIN value_set_members USING (code_system, code)
    WHERE code IS NOT NULL
    GROUP BY ALL
) c
