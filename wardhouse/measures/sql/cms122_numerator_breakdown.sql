SELECT coalesce(numerator_reason, 'CONTROLLED (not in numerator)') AS category, count(*) AS patient_count,
       round(1000 * count(*) / sum(count(*)) OVER ()) / 10 AS pct
FROM cms122_measure
GROUP BY category
ORDER BY patient_count DESC, category
