SELECT patient_id, count(DISTINCT condition_id) AS condition_count, list_sort(list(DISTINCT code)) AS codes,
       (patient_id IN (SELECT patient_id FROM stg_patient)) IS TRUE AS is_staged
FROM (SELECT *, unnest(json_extract(codings_json, '$[*]')) AS coding FROM stg_condition WHERE is_active_confirmed)
JOIN value_set_members ON code = (coding ->> 'code') AND code_system = (coding ->> 'system')
WHERE value_set_oid = '2.16.840.1.113883.3.464.1003.103.12.1001'
  AND patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM diabetic_cohort)
GROUP BY patient_id
