WITH eligible AS (
    SELECT global_patient_id, record_count
    FROM dim_patient JOIN master_patient_index USING (patient_id)
    WHERE global_patient_id IN (
        SELECT global_patient_id FROM qualifying_visits JOIN master_patient_index USING (patient_id) WHERE visit_year = 2024
    )
    GROUP BY global_patient_id, record_count
    HAVING bool_or(is_diabetic) AND NOT bool_or(is_deceased) AND 2024 - year(min(birth_date)) BETWEEN 18 AND 75
), chosen AS (
    SELECT global_patient_id, value_quantity, effective_datetime, data_absent_reason_code
    FROM final_hba1c JOIN master_patient_index USING (patient_id)
    WHERE year(effective_local_date) = 2024
    QUALIFY row_number() OVER (
        PARTITION BY global_patient_id
        ORDER BY effective_datetime DESC, observation_id DESC NULLS LAST, value_quantity DESC NULLS LAST,
                 data_absent_reason_code DESC NULLS LAST
    ) = 1
)
SELECT global_patient_id, record_count, reason IS NOT NULL AS in_numerator, reason AS numerator_reason,
       value_quantity AS hba1c_value, effective_datetime AS hba1c_date
FROM (
    SELECT *, CASE WHEN effective_datetime IS NULL THEN 'NO_RESULT'
                   WHEN value_quantity > 9 THEN 'POOR_CONTROL'
                   WHEN value_quantity IS NULL AND data_absent_reason_code IS NOT NULL THEN 'ABSENT_RESULT'
              END AS reason
    FROM eligible LEFT JOIN chosen USING (global_patient_id)
)
