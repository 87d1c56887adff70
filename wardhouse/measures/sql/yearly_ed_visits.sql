-- The emergency visits of every calendar year, with the admission that followed.
SELECT v.*, min(stay.encounter_start) AS admission_start, count(stay.encounter_start) > 0 AS admitted
FROM (
    SELECT year(encounter_start_local_date) AS measurement_year, min(encounter_start_local_date) AS arrival_date,
           encounter_id AS ed_encounter_id, patient_id, encounter_start AS ed_arrival, encounter_end AS ed_departure,
           encounter_duration_minutes AS ed_time_minutes, service_provider_id, service_provider_display,
           bool_or(is_ed_encounter) AS by_class, count(code) > 0 AS by_value_set
    FROM stg_encounter
    LEFT JOIN value_set_members
        ON code = type_code AND code_system = type_system AND value_set_oid = '2.16.840.1.113883.3.464.1003.101.12.1010'
    WHERE encounter_duration_minutes > 0 AND (is_ed_encounter OR code IS NOT NULL)
    GROUP BY ALL
) v
LEFT JOIN (SELECT * FROM stg_encounter WHERE is_inpatient_encounter) stay
    ON stay.patient_id = v.patient_id AND stay.encounter_start BETWEEN ed_departure AND ed_departure + INTERVAL 24 HOURS
GROUP BY ALL
