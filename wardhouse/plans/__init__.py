"""Multi-step pipelines: the model build with its data quality checks, and the scheduled run from files to marts."""
