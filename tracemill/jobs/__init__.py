"""Batch jobs that read input paths and write tables: reports, ingestion and table maintenance.

Each ``query_`` function runs a job on a trace directory and writes its output to the shared scratch directory.
"""
