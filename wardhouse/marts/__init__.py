"""Dimensional data marts for patients, clinical facts, patient history and the provider directory."""
