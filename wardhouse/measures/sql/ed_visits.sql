SELECT * EXCLUDE (measurement_year, arrival_date) FROM yearly_ed_visits WHERE measurement_year = 2024
