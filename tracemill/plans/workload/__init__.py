"""Workload analysis: job summaries, recurrence and placement."""
