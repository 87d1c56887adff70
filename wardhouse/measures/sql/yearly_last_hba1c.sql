-- Each patient's last final HbA1c of each year.
SELECT patient_id, year(effective_local_date) AS test_year, observation_id, value_quantity AS hba1c_value,
       effective_datetime AS hba1c_date, data_absent_reason_code,
       count(DISTINCT observation_id) OVER (PARTITION BY patient_id, test_year) AS test_count
FROM final_hba1c
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_id, test_year
    ORDER BY effective_datetime DESC, observation_id DESC NULLS LAST, value_quantity DESC NULLS LAST,
             data_absent_reason_code DESC NULLS LAST
) = 1
