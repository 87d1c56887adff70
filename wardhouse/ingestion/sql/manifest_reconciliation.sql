SELECT load_id, stage_name, coalesce(m.n, 0) AS manifest_rows, recorded_rows, coalesce(r.n, 0) AS actual_rows,
       CASE WHEN m.n IS NULL THEN 'unrecorded'
            WHEN finished = 0 THEN 'unfinished'
            WHEN recorded_rows IS NULL OR recorded_rows <> actual_rows THEN 'count_mismatch'
            WHEN m.n > 1 THEN 'repeated'
            ELSE 'ok'
       END AS finding
FROM (
    SELECT load_id, stage_name, count(*) AS n, max(rows_loaded) AS recorded_rows,
           count(*) FILTER (load_status <> 'PENDING') AS finished
    FROM load_manifest
    GROUP BY ALL
) m
FULL JOIN (SELECT load_id, stage_name, count(*) AS n FROM raw_rows GROUP BY ALL) r USING (load_id, stage_name)
