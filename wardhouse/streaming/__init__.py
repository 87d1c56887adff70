"""Structured Streaming jobs. Results are independent of batch boundaries and restarts, and late data is never dropped."""
