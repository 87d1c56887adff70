SELECT coalesce(g, '(all)') AS gender, coalesce(r, '(all)') AS race, coalesce(e, '(all)') AS ethnicity,
       coalesce(a, '(all)') AS age_band, count(*) AS denominator, count(*) FILTER (in_numerator) AS numerator,
       100 * numerator / denominator AS rate_pct
FROM (
    SELECT coalesce(gender, '(none)') AS g, coalesce(race, '(none)') AS r, coalesce(ethnicity, '(none)') AS e,
           CASE WHEN year(birth_date) >= 1980 THEN '18-44' WHEN year(birth_date) >= 1960 THEN '45-64' ELSE '65-75' END
               AS a,
           in_numerator
    FROM cms122_measure
)
GROUP BY CUBE (g, r, e, a)
HAVING count(*) > 0
