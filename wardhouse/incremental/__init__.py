"""Incremental tables that merge each new batch of bundles without reparsing earlier batches."""
