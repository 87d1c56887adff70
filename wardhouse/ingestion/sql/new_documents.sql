-- The delivered documents of files that no earlier load has taken.
SELECT * FROM delivered_documents WHERE file_name IN (SELECT file_name FROM stage_file_routing WHERE disposition = 'new')
