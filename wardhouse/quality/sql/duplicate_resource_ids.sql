SELECT model, cell AS resource_id, count(*) AS row_count, count(DISTINCT source_filename) AS file_count,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM staged_cells
WHERE 'stg_' || column_name = model || '_id' AND cell IS NOT NULL
GROUP BY model, cell
HAVING count(*) > 1
