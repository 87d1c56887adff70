SELECT * EXCLUDE (measurement_year) FROM yearly_cms122 WHERE measurement_year = 2024
