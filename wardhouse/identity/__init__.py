"""Identity resolution across source systems: surrogate keys, patient record linkage and duplicate detection."""
