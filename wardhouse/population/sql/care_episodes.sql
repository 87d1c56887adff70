WITH stays AS (
    SELECT * FROM stg_encounter
    WHERE encounter_class_code IN ('EMER', 'IMP', 'OBSENC') AND patient_id <> '' AND encounter_end >= encounter_start
), openings AS (
    SELECT DISTINCT patient_id, encounter_start AS episode_start
    FROM stays s
    WHERE NOT EXISTS (
        SELECT 1 FROM stays earlier
        WHERE earlier.patient_id = s.patient_id AND earlier.encounter_start < s.encounter_start
          AND s.encounter_start <= earlier.encounter_end + INTERVAL 24 HOURS
    )
), episodes AS (
    SELECT s.patient_id, episode_start, max(encounter_end) AS episode_end,
           count(DISTINCT encounter_id) AS encounter_count, bool_or(is_inpatient_encounter) AS has_inpatient
    FROM stays s ASOF JOIN openings o ON o.patient_id = s.patient_id AND s.encounter_start >= o.episode_start
    GROUP BY ALL
)
SELECT *, has_inpatient AND EXISTS (
    SELECT 1 FROM episodes later
    WHERE later.patient_id = e.patient_id AND later.has_inpatient AND later.episode_start > e.episode_start
      AND later.episode_start <= e.episode_end + INTERVAL 720 HOURS
) AS readmitted_30d
FROM episodes e
