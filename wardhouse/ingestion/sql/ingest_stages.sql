SELECT *, CASE WHEN rows_loaded = 0 AND rows_rejected = 0 THEN 'SKIPPED'
               WHEN rows_rejected = 0 THEN 'LOADED'
               WHEN rows_loaded > 0 THEN 'PARTIAL'
               ELSE 'FAILED'
          END AS load_status
FROM (
    SELECT s AS stage_name,
           (SELECT count(*) FROM first_deliveries f WHERE f.stage_name = s) AS file_count,
           (SELECT CAST(coalesce(sum(strlen(content)), 0) AS BIGINT) FROM first_deliveries f WHERE f.stage_name = s)
               AS total_bytes,
           (SELECT count(*) FROM new_documents d WHERE d.stage_name = s AND reason IS NULL) AS rows_loaded,
           (SELECT count(reason) FROM new_documents d WHERE d.stage_name = s) AS rows_rejected
    FROM (VALUES ('organization'), ('practitioner'), ('patient')) AS stages(s)
)
