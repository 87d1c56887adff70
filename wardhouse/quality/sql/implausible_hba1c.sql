SELECT observation_id, patient_id, effective_datetime, value_quantity, value_unit, source_filename,
       CASE WHEN value_quantity > 20 THEN 'high' ELSE 'low' END AS side
FROM stg_observation
WHERE observation_code = '4548-4' AND (value_quantity < 3 OR value_quantity > 20)
