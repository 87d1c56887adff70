SELECT file_name AS source_filename, file_row_number, stage_name, reason, size_bytes
FROM new_documents
WHERE reason IS NOT NULL
