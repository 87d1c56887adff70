SELECT facility_id, period,
       (SELECT max(name) FROM provider_directory WHERE kind = 'organization' AND identifier = facility_id)
           AS facility_name,
       * EXCLUDE (facility_id, period),
       CAST(rank() OVER (PARTITION BY period ORDER BY median_minutes) AS INTEGER) AS speed_rank
FROM (
    SELECT coalesce(service_provider_id, '(none)') AS facility_id, period, count(*) AS visit_count,
           avg(ed_time_minutes) AS mean_minutes, median(ed_time_minutes) AS median_minutes,
           quantile_cont(ed_time_minutes, 0.9) AS p90_minutes
    FROM (SELECT *, unnest(['YEAR', 'Q' || quarter(arrival_date)]) AS period FROM yearly_ed_visits)
    WHERE admitted AND measurement_year = 2024
    GROUP BY ALL
)
