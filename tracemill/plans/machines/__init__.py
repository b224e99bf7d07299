"""Analyses of machine availability, capacity, load and failure patterns."""
