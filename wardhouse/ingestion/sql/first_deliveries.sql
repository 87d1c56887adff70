-- Each file name's earliest delivery, with its stage.
SELECT file_name,
       CASE WHEN file_name NOT LIKE '%.json' THEN NULL
            WHEN file_name LIKE '%hospitalInformation%' THEN 'organization'
            WHEN file_name LIKE '%practitionerInformation%' THEN 'practitioner'
            ELSE 'patient'
       END AS stage_name,
       arrived_at, content
FROM stage_files
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at) = 1
