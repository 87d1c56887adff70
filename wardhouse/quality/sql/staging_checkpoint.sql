SELECT *, bool_and(success) OVER () AS checkpoint_success
FROM (
    SELECT 'hba1c_in_range' AS check_name, count(*) AS observed, count(*) = 0 AS success FROM implausible_hba1c
    UNION ALL
    SELECT 'patient_id_not_null', count(*), count(*) = 0 FROM stg_observation WHERE patient_id IS NULL
    UNION ALL
    SELECT 'row_count', count(*), count(*) BETWEEN 10000 AND 500000 FROM stg_observation
)
