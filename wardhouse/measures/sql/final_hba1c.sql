-- The final observations in the HbA1c value set, of any date.
SELECT o.*
FROM stg_observation o
JOIN value_set_members ON code = observation_code AND code_system = observation_code_system
WHERE status = 'final' AND value_set_oid = '2.16.840.1.113883.3.464.1003.198.12.1013'
