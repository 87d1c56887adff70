-- For each measure row, the value of the patient's last HbA1c test of any status, if it has one.
SELECT value_quantity AS v
FROM cms122_measure
JOIN (
    SELECT patient_id, value_quantity
    FROM stg_observation
    WHERE is_hba1c AND year(effective_local_date) = 2024
    QUALIFY row_number() OVER (
        PARTITION BY patient_id
        ORDER BY effective_datetime DESC, observation_id DESC NULLS LAST, value_quantity DESC NULLS LAST
    ) = 1
) USING (patient_id)
WHERE value_quantity IS NOT NULL
