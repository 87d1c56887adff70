WITH attributed AS (
    SELECT patient_id, practitioner_npi AS npi
    FROM qualifying_visits
    WHERE visit_year = 2024 AND practitioner_npi <> ''
    GROUP BY patient_id, practitioner_npi
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY count(DISTINCT encounter_id) DESC, max(encounter_start) DESC, practitioner_npi
    ) = 1
), rates AS (
    SELECT coalesce(npi, '(none)') AS practitioner_npi, count(DISTINCT patient_id) AS denominator,
           count(DISTINCT patient_id) FILTER (in_numerator) AS numerator
    FROM cms122_measure LEFT JOIN attributed USING (patient_id)
    GROUP BY ALL
)
SELECT practitioner_npi,
       (SELECT max(name) FROM provider_directory WHERE kind = 'practitioner' AND identifier = practitioner_npi)
           AS practitioner_name,
       denominator, numerator, 100 * numerator / denominator AS rate_pct
FROM rates
