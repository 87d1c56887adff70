WITH counted_tests AS (
    SELECT o.*, unnest([
        CASE WHEN status = 'final' THEN 'observed' END,
        CASE WHEN status IN ('final', 'amended', 'corrected') THEN 'with_revised_results' END,
        CASE WHEN status IN ('final', 'preliminary') THEN 'with_preliminary_results' END,
        CASE WHEN status = 'final' AND value_quantity BETWEEN 3 AND 20 THEN 'plausible_values_only' END
    ]) AS scenario
    FROM stg_observation o
    JOIN value_set_members ON code = observation_code AND code_system = observation_code_system
    WHERE value_set_oid = '2.16.840.1.113883.3.464.1003.198.12.1013' AND year(effective_local_date) = 2024
), last_tests AS (
    SELECT * FROM counted_tests
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, scenario
        ORDER BY effective_datetime DESC NULLS LAST, observation_id DESC NULLS LAST, value_quantity DESC NULLS LAST,
                 data_absent_reason_code DESC NULLS LAST
    ) = 1
), cases AS (
    SELECT DISTINCT patient_id,
           unnest(['observed', 'with_revised_results', 'with_preliminary_results', 'plausible_values_only']) AS scenario
    FROM cms122_measure
)
SELECT scenario, count(*) AS denominator,
       count(*) FILTER (status IS NULL OR value_quantity IS NULL AND data_absent_reason_code IS NOT NULL) AS untested,
       count(*) FILTER (value_quantity > 9) AS poor_control,
       untested + poor_control AS numerator, 100 * numerator / denominator AS rate_pct
FROM cases LEFT JOIN last_tests USING (patient_id, scenario)
GROUP BY scenario
