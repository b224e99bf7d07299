"""Spark jobs that load, validate and analyse the machine, job, task and usage logs of a compute cluster."""

__version__ = "0.1.0"
