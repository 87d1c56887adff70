SELECT v.patient_id, ed_encounter_id, ed_departure, min(v.admission_start) AS admission_start,
       (epoch_us(min(v.admission_start)) - epoch_us(ed_departure)) // 1000000 AS wait_seconds
FROM yearly_ed_visits v
WHERE admitted AND v.patient_id <> '' AND ed_encounter_id IS NOT NULL
GROUP BY v.patient_id, ed_encounter_id, ed_departure
