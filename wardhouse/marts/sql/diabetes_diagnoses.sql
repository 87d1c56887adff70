-- The active, confirmed conditions in the diabetes value set.
SELECT c.*
FROM stg_condition c
JOIN value_set_members ON code = condition_code AND code_system = condition_code_system
WHERE is_active_confirmed AND value_set_oid = '2.16.840.1.113883.3.464.1003.103.12.1001'
