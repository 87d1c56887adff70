-- The prescriptions of a glucose-lowering drug, whatever their status.
SELECT m.*
FROM stg_medication_request m
JOIN value_set_members ON code = medication_code AND code_system = medication_code_system
WHERE value_set_oid = '2.999.7.1'
