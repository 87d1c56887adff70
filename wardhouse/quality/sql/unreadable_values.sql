SELECT raw_bundle_id, entry_index, path, resource_type, resource_id, raw_value
FROM typed_values
WHERE NOT is_superseded AND moment IS NULL AND amount IS NULL AND resource_type <> 'Procedure'
  AND path NOT LIKE '%[0]%' AND path <> 'dispenseRequest.numberOfRepeatsAllowed'
