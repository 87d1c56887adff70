SELECT *, CASE WHEN rows_loaded + rows_rejected = 0 THEN 'SKIPPED'
               WHEN rows_rejected = 0 THEN 'LOADED'
               WHEN rows_loaded > 0 THEN 'PARTIAL'
               ELSE 'FAILED'
          END AS file_status
FROM (
    SELECT file_name AS source_filename, stage_name,
           count(file_row_number) - count(reason) AS rows_loaded, count(reason) AS rows_rejected
    FROM first_deliveries LEFT JOIN delivered_documents USING (file_name, stage_name)
    WHERE stage_name IS NOT NULL
    GROUP BY ALL
)
