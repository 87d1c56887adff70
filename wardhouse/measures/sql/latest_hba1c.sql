SELECT * EXCLUDE (test_year) FROM yearly_last_hba1c WHERE test_year = 2024
