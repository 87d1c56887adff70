SELECT patient_id, source_filename, age, qualifying_encounters,
       CASE WHEN NOT is_diabetic THEN 'not_diabetic'
            WHEN is_deceased THEN 'deceased'
            WHEN age IS NULL OR age < 18 OR age > 75 THEN 'age'
            WHEN qualifying_encounters = 0 THEN 'no_encounter'
            ELSE 'eligible'
       END AS outcome
FROM (
    SELECT *, CAST(2024 - year(birth_date) AS INTEGER) AS age,
           (SELECT count(*) FROM qualifying_visits v WHERE v.patient_id = p.patient_id AND visit_year = 2024)
               AS qualifying_encounters
    FROM dim_patient p
)
