-- Every document of the first deliveries, with the reason why a load would reject it.
SELECT stage_name, file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_number) AS file_row_number,
       body, strlen(body) AS size_bytes,
       CASE WHEN regexp_full_match(body, '\s*') THEN 'blank'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
       END AS reason,
       CASE WHEN reason IS NULL THEN len(json_extract(body, '$.entry[*]')) END AS entry_count
FROM (
    SELECT stage_name, file_name, unnest(bodies) AS body, generate_subscripts(bodies, 1) AS line_number
    FROM (
        SELECT *, CASE WHEN file_name LIKE '%.lines.json' THEN regexp_split_to_array(content, '\r?\n') ELSE [content] END
                  AS bodies
        FROM first_deliveries
    )
)
WHERE stage_name IS NOT NULL AND NOT (file_name LIKE '%.lines.json' AND regexp_full_match(body, '\s*'))
