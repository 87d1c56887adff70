-- The diabetes measure for every calendar year.
SELECT visit_year AS measurement_year, p.patient_id, birth_date, gender, race, ethnicity,
       make_date(visit_year, 1, 1) AS measurement_period_start, make_date(visit_year, 12, 31) AS measurement_period_end,
       true AS in_denominator,
       (h.patient_id IS NULL OR hba1c_value > 9 OR hba1c_value IS NULL AND data_absent_reason_code IS NOT NULL) IS TRUE
           AS in_numerator,
       CASE WHEN h.patient_id IS NULL THEN 'NO_RESULT'
            WHEN hba1c_value > 9 THEN 'POOR_CONTROL'
            WHEN in_numerator THEN 'ABSENT_RESULT'
       END AS numerator_reason,
       hba1c_value, hba1c_date, data_absent_reason_code,
       CASE WHEN in_numerator THEN 'POOR_CONTROL' ELSE 'CONTROLLED' END AS measure_result
FROM dim_patient p
JOIN (SELECT DISTINCT patient_id, visit_year FROM qualifying_visits) v ON v.patient_id = p.patient_id
LEFT JOIN yearly_last_hba1c h ON h.patient_id = p.patient_id AND test_year = visit_year
WHERE is_diabetic AND NOT is_deceased AND visit_year - year(birth_date) BETWEEN 18 AND 75
