"""Risk models trained on the staged records."""
