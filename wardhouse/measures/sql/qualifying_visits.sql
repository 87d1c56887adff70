-- The encounters whose class qualifies for CMS122, with the year that they count in.
SELECT *, year(encounter_start_local_date) AS visit_year
FROM stg_encounter
WHERE encounter_class_code IN ('AMB', 'EMER', 'IMP', 'OBSENC')
