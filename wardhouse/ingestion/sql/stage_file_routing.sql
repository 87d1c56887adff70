SELECT file_name, stage_name, arrived_at, strlen(content) AS size_bytes, delivery_count, content_differs,
       CASE WHEN stage_name IS NULL THEN 'ignored'
            WHEN EXISTS (SELECT 1 FROM raw_rows r WHERE r.stage_name = f.stage_name AND source_filename = f.file_name)
                THEN 'already_loaded'
            ELSE 'new'
       END AS disposition
FROM first_deliveries f
JOIN (
    SELECT file_name, count(*) AS delivery_count, count(DISTINCT content) > 1 AS content_differs
    FROM stage_files
    GROUP BY file_name
) USING (file_name)
