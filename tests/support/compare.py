"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tracemill.catalog import expand_sql

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def connect_duckdb(trace_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the trace directory."""
    connection = duckdb.connect()
    for path in Path(trace_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def fetch_sql_rows(trace_dir, sql: str) -> list[tuple]:
    """Run a DuckDB query against the trace directory and return its rows."""
    return connect_duckdb(trace_dir).execute(expand_sql(sql)).fetchall()


def assert_matches_sql(result_df: DataFrame, trace_dir, sql: str) -> None:
    """Assert that the DataFrame matches the DuckDB query's column names, column order, non-array types and rows."""
    connection = connect_duckdb(trace_dir)
    expected_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    assert result_df.columns == [column[0] for column in expected_schema]
    for (name, actual_type), (_, expected_type, *_) in zip(
        result_df.dtypes, expected_schema
    ):
        if not actual_type.startswith("array"):
            assert actual_type == _SPARK_TYPES.get(
                expected_type, expected_type.lower()
            ), name
    assert_rows_equal(result_df, connection.execute(sql).fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order. Doubles use a tolerance because summation order affects rounding."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _is_close(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected)} rows differ, first {mismatches[0]}"
    assert len(actual) == len(expected)


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = map(
        _normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows
    )

    def sort_key(row: tuple):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            float(f"{value:.6g}") for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _is_close(mine, theirs) -> bool:
    if isinstance(mine, tuple) and isinstance(theirs, tuple):
        return len(mine) == len(theirs) and all(map(_is_close, mine, theirs))
    if isinstance(mine, float) and isinstance(theirs, float):
        return math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return mine == theirs
