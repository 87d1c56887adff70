WITH parents AS (
    SELECT 'patient_id' AS column_name, patient_id AS cell FROM stg_patient
    UNION SELECT 'encounter_id', encounter_id FROM stg_encounter
    UNION SELECT 'service_provider_id', identifier FROM provider_records WHERE kind = 'organization'
    UNION SELECT unnest(['practitioner_npi', 'requester_npi']), identifier FROM provider_records WHERE kind = 'practitioner'
)
SELECT model, column_name, cell AS missing_value, count(*) AS row_count
FROM staged_cells ANTI JOIN parents USING (column_name, cell)
WHERE cell IS NOT NULL
  AND column_name IN ('patient_id', 'encounter_id', 'service_provider_id', 'practitioner_npi', 'requester_npi')
GROUP BY ALL
