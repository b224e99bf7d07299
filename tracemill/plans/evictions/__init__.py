"""Analyses of eviction probability, causes and outcomes."""
