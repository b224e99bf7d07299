"""Data quality checks for the logs: gaps, out-of-order events, duplicates and orphaned references."""
