"""Spark MLlib models trained on the trace data."""
