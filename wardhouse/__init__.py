"""A clinical data warehouse on Spark that builds data marts and quality measures from FHIR R4 bundles."""

__version__ = "0.1.0"
