SELECT * EXCLUDE (by_class, by_value_set, admission_start, admitted),
       DATE '2024-01-01' AS measurement_period_start, DATE '2024-12-31' AS measurement_period_end,
       median(ed_time_minutes) OVER () AS median_ed_time_minutes_overall,
       median(ed_time_minutes) OVER (PARTITION BY service_provider_id) AS median_ed_time_minutes_by_facility
FROM ed_visits
WHERE admitted
