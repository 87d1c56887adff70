SELECT resource_id AS medication_request_id,
       split_part(r ->> '$.subject.reference', 'urn:uuid:', 2) AS patient_id,
       split_part(r ->> '$.encounter.reference', 'urn:uuid:', 2) AS encounter_id,
       r ->> 'status' AS status,
       r ->> 'intent' AS intent,
       r ->> '$.medicationCodeableConcept.coding[0].code' AS medication_code,
       r ->> '$.medicationCodeableConcept.coding[0].display' AS medication_display,
       r ->> '$.medicationCodeableConcept.coding[0].system' AS medication_code_system,
       r ->> '$.medicationCodeableConcept.text' AS medication_text,
       nullif(CAST(r -> '$.medicationCodeableConcept.coding' AS VARCHAR), 'null') AS medication_codings_json,
       moments['authoredOn'] AS authored_on,
       split_part(r ->> '$.requester.reference', '|', 2) AS requester_npi,
       r ->> '$.requester.display' AS requester_display,
       r ->> '$.dosageInstruction[0].text' AS dosage_text,
       CAST(amounts['dosageInstruction[0].timing.repeat.frequency'] AS INTEGER) AS dosage_frequency,
       amounts['dosageInstruction[0].timing.repeat.period'] AS dosage_period,
       r ->> '$.dosageInstruction[0].timing.repeat.periodUnit' AS dosage_period_unit,
       amounts['dosageInstruction[0].doseAndRate[0].doseQuantity.value'] AS dose_quantity_value,
       r ->> '$.dosageInstruction[0].doseAndRate[0].doseQuantity.unit' AS dose_quantity_unit,
       CAST(amounts['dispenseRequest.numberOfRepeatsAllowed'] AS INTEGER) AS refills_allowed,
       amounts['dispenseRequest.quantity.value'] AS dispense_quantity,
       r ->> '$.dispenseRequest.quantity.unit' AS dispense_quantity_unit,
       moments['dispenseRequest.validityPeriod.start'] AS validity_start,
       moments['dispenseRequest.validityPeriod.end'] AS validity_end,
       r ->> '$.reasonCode[0].coding[0].code' AS reason_code,
       r ->> '$.reasonCode[0].coding[0].display' AS reason_display,
       r ->> '$.reasonCode[0].coding[0].system' AS reason_system,
       nullif(CAST(r -> 'dosageInstruction' AS VARCHAR), 'null') AS dosage_instructions_json,
       nullif(CAST(r -> 'reasonCode' AS VARCHAR), 'null') AS reason_codes_json,
       source_filename, loaded_at
FROM typed_resources
WHERE resource_type = 'MedicationRequest' AND NOT is_superseded
