SELECT CAST(timezone('UTC', datetime_loaded) AS DATE) AS load_date, stage_name, count(*) AS attempts,
       count(*) FILTER (load_status = 'FAILED') AS failed,
       count(*) FILTER (load_status = 'PARTIAL') AS "partial",
       count(*) FILTER (load_status = 'PENDING') AS pending,
       CAST(sum(loaded) AS BIGINT) AS rows_loaded, CAST(sum(rejected) AS BIGINT) AS rows_rejected,
       100 * sum(rejected) / nullif(sum(loaded) + sum(rejected), 0) AS reject_pct,
       coalesce(list_sort(list(DISTINCT error_type) FILTER (error_message IS NOT NULL)), []) AS error_types
FROM (
    SELECT DISTINCT *, coalesce(rows_loaded, 0) AS loaded, coalesce(rows_rejected, 0) AS rejected,
           CASE WHEN NOT json_valid(error_message) THEN 'unreadable'
                WHEN json_type(error_message, '$.error_type') = 'VARCHAR' THEN error_message ->> 'error_type'
                ELSE 'unreadable'
           END AS error_type
    FROM load_manifest
)
GROUP BY load_date, stage_name
