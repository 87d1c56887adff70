WITH adults AS (
    SELECT * FROM dim_patient WHERE is_diabetic AND NOT is_deceased AND 2024 - year(birth_date) BETWEEN 18 AND 75
), steps(step_number, step, patient_count) AS (
    SELECT 1, 'All patients', count(*) FROM dim_patient
    UNION ALL SELECT 2, 'Diabetic diagnosis', count(*) FROM dim_patient WHERE is_diabetic
    UNION ALL SELECT 3, 'Alive', count(*) FROM dim_patient WHERE is_diabetic AND NOT is_deceased
    UNION ALL SELECT 4, 'Age 18-75', count(*) FROM adults
    UNION ALL SELECT 5, 'Qualifying encounter in 2024', count(DISTINCT patient_id)
              FROM adults JOIN qualifying_visits USING (patient_id) WHERE visit_year = 2024
    UNION ALL SELECT 6, 'Final denominator', count(*) FROM cms122_measure
)
SELECT *, (SELECT count(DISTINCT patient_count) = 1 FROM steps WHERE step_number >= 5) AS matches_measure FROM steps
