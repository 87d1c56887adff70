SELECT y AS measurement_year,
       (SELECT count(*) FROM yearly_cms122 m WHERE m.measurement_year = y) AS cms122_denominator,
       (SELECT count(*) FROM yearly_cms122 m WHERE m.measurement_year = y AND in_numerator) AS cms122_numerator,
       (SELECT avg(100 * CAST(in_numerator AS INTEGER)) FROM yearly_cms122 m WHERE m.measurement_year = y)
           AS cms122_rate_pct,
       (SELECT count(*) FROM yearly_ed_visits v WHERE v.measurement_year = y AND admitted) AS cms111_visits,
       (SELECT median(ed_time_minutes) FROM yearly_ed_visits v WHERE v.measurement_year = y AND admitted)
           AS cms111_median_minutes
FROM (VALUES (2022), (2023), (2024)) AS years(y)
