SELECT *, CASE pathway WHEN 'NO_RESULT' THEN hba1c_count = 0
                       WHEN 'POOR_CONTROL' THEN hba1c_value > 9
                       WHEN 'ABSENT_RESULT' THEN hba1c_value IS NULL
                       WHEN 'CONTROLLED' THEN hba1c_count > 0
          END AS consistent
FROM (
    SELECT m.patient_id, coalesce(numerator_reason, 'CONTROLLED') AS pathway, hba1c_value,
           count(DISTINCT observation_id) AS hba1c_count
    FROM cms122_measure m
    LEFT JOIN stg_observation o ON o.patient_id = m.patient_id AND is_hba1c AND year(effective_local_date) = 2024
    GROUP BY ALL
)
