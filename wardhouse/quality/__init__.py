"""Data quality: gates that fail a run, declarative model checks and row-level audits."""
