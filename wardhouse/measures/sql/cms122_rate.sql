SELECT count(*) AS denominator,
       count(*) FILTER (numerator_reason = 'NO_RESULT') AS no_result,
       count(*) FILTER (numerator_reason = 'POOR_CONTROL') AS poor_control,
       count(*) FILTER (numerator_reason = 'ABSENT_RESULT') AS absent_result,
       count(*) FILTER (in_numerator) AS numerator,
       avg(100 * CAST(in_numerator AS INTEGER)) AS rate_pct,
       CAST(27.3 AS DOUBLE) AS benchmark_pct
FROM cms122_measure
