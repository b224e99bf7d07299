"""Trace analyses, grouped by subject.

Each analysis transforms log DataFrames into a result DataFrame. Its ``query_`` wrapper runs it on a
trace directory, and the ``.sql`` file of the same name is the reference implementation used in tests.
"""
