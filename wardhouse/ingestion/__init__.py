"""Ingestion of landing files into the raw tables: routing, loading, the load manifest and supersession."""
