SELECT patient_id, max(effective_datetime) AS hba1c_date,
       first(value_quantity ORDER BY effective_datetime DESC, value_quantity DESC) AS hba1c_value,
       hba1c_value > 9 AS is_poor_control,
       min(effective_datetime) FILTER (value_quantity > 9) AS first_poor_at
FROM final_hba1c
WHERE patient_id <> '' AND effective_datetime IS NOT NULL AND value_quantity IS NOT NULL
GROUP BY patient_id
