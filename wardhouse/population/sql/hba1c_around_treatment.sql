WITH starts AS (
    SELECT patient_id, min(authored_on) AS treatment_start
    FROM glucose_prescriptions
    WHERE status IN ('active', 'completed', 'stopped') AND authored_on IS NOT NULL AND patient_id <> ''
    GROUP BY patient_id
), tests AS (
    SELECT starts.*, effective_datetime AS t, value_quantity AS v,
           (epoch_us(effective_datetime) - epoch_us(treatment_start)) / 86400e6 AS days_after
    FROM starts LEFT JOIN final_hba1c h ON h.patient_id = starts.patient_id AND value_quantity IS NOT NULL
)
SELECT patient_id, treatment_start,
       max(t) FILTER (days_after BETWEEN -365 AND 0) AS baseline_at,
       first(v ORDER BY t DESC, v DESC) FILTER (days_after BETWEEN -365 AND 0) AS baseline_value,
       min(t) FILTER (days_after BETWEEN 60 AND 365) AS followup_at,
       first(v ORDER BY t, v DESC) FILTER (days_after BETWEEN 60 AND 365) AS followup_value
FROM tests
GROUP BY patient_id, treatment_start
