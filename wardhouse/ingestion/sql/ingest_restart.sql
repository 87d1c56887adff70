WITH runs(run_number, stage_name, outcome) AS (VALUES
    (1, 'organization', 'loads'), (1, 'practitioner', 'FAILED'),
    (2, 'organization', 'SKIPPED'), (2, 'practitioner', 'loads'), (2, 'patient', 'loads'),
    (3, 'organization', 'SKIPPED'), (3, 'practitioner', 'SKIPPED'), (3, 'patient', 'SKIPPED')
)
SELECT run_number, stage_name,
       CASE WHEN outcome = 'loads' THEN clean.rows_loaded ELSE 0 END AS rows_loaded,
       CASE WHEN outcome = 'loads' THEN clean.rows_rejected ELSE 0 END AS rows_rejected,
       CASE WHEN outcome = 'loads' THEN clean.load_status ELSE outcome END AS load_status,
       outcome = 'FAILED' AS has_error,
       (SELECT count(*) FROM raw_rows r WHERE r.stage_name = runs.stage_name)
           + CASE WHEN outcome = 'FAILED' THEN 0 ELSE clean.rows_loaded END AS raw_rows_after
FROM runs JOIN ingest_stages clean USING (stage_name)
