-- Every date, time and number that a resource gives at one of the typed paths, as text and as read.
SELECT raw_bundle_id, entry_index, is_superseded, resource_type, resource_id, path, raw_value,
       CASE WHEN kind IN ('date', 'time') AND regexp_full_match(raw_value, '\d{4}-\d\d-\d\d')
                THEN try_cast(raw_value || ' 00:00:00+00' AS TIMESTAMPTZ)
            WHEN kind = 'time' AND regexp_full_match(
                    raw_value, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN try_cast(raw_value AS TIMESTAMPTZ)
       END AS moment,
       CASE WHEN moment IS NOT NULL THEN try_cast(left(raw_value, 10) AS DATE) END AS written_day,
       CASE WHEN kind = 'number' AND (json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                      OR regexp_full_match(raw_value, '-?\d+(\.\d+)?'))
                THEN try_cast(raw_value AS DOUBLE)
       END AS amount
FROM (
    SELECT *, json_extract_string(r, '$.' || path) AS raw_value, json_type(r, '$.' || path) AS json_kind
    FROM bundle_resources
    JOIN (
        SELECT resource_type, kind, unnest(paths) AS path
        FROM (VALUES
            ('Patient', 'date', ['birthDate']),
            ('Patient', 'time', ['deceasedDateTime']),
            ('Encounter', 'time', ['period.start', 'period.end']),
            ('Condition', 'time', ['onsetDateTime', 'onsetPeriod.start', 'abatementDateTime',
                                   'abatementPeriod.start', 'recordedDate']),
            ('Observation', 'time', ['effectiveDateTime', 'effectivePeriod.start', 'issued']),
            ('Observation', 'number', ['valueQuantity.value', 'referenceRange[0].low.value',
                                       'referenceRange[0].high.value']),
            ('Procedure', 'time', ['performedDateTime', 'performedPeriod.start', 'performedPeriod.end']),
            ('MedicationRequest', 'time', ['authoredOn', 'dispenseRequest.validityPeriod.start',
                                           'dispenseRequest.validityPeriod.end']),
            ('MedicationRequest', 'number', ['dispenseRequest.quantity.value',
                                             'dispenseRequest.numberOfRepeatsAllowed',
                                             'dosageInstruction[0].timing.repeat.frequency',
                                             'dosageInstruction[0].timing.repeat.period',
                                             'dosageInstruction[0].doseAndRate[0].doseQuantity.value'])
        ) AS declared(resource_type, kind, paths)
    ) USING (resource_type)
)
WHERE raw_value IS NOT NULL
