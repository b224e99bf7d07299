"""Edge case tests for the column helpers."""

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support.tables import frame
from tracemill.functions.columns import hash_columns
from tracemill.functions.numbers import (
    correlation,
    ceil_period_no,
    percent,
    period_no,
    safe_ratio,
)
from tracemill.functions.text import (
    format_percentage,
    format_fixed_point,
    format_duration,
    format_plain_decimal,
)


def evaluate(spark, sql_type, values, column):
    return [
        row[0]
        for row in frame(spark, f"x {sql_type}", [(value,) for value in values])
        .select(column)
        .collect()
    ]


def test_periods_are_exact_for_negative_and_extreme_times(spark):
    times = [-(2**63), -301, -300, -1, 0, 1, 299, 300, 2**53 + 1, 2**63 - 1]
    assert evaluate(spark, "bigint", times, period_no("x", 300)) == [
        time // 300 for time in times
    ]
    assert evaluate(spark, "bigint", times, ceil_period_no("x", 300)) == [
        -(-time // 300) for time in times
    ]


def test_division_by_zero_returns_zero_ratio_and_null_percent(spark):
    assert evaluate(spark, "double", [0.0, 4.0, None], safe_ratio(lit(1), "x")) == [
        0.0,
        0.25,
        None,
    ]
    assert evaluate(spark, "double", [0.0, 4.0, None], percent(lit(1), "x")) == [
        None,
        25.0,
        None,
    ]


def test_correlation_with_constant_is_null(spark):
    df = frame(
        spark,
        "x double, y double, flat double",
        [(1.0, 6.0, 0.1), (2.0, 4.0, 0.1), (3.0, 2.0, 0.1)],
    )
    assert tuple(df.agg(correlation("x", "y"), correlation("x", "flat")).first()) == (
        pytest.approx(-1),
        None,
    )


def test_format_duration_is_unpadded_and_does_not_wrap_hours(spark):
    ticks = [0, 1_861_999_999, 108_300_000_000, None]
    assert evaluate(spark, "bigint", ticks, format_duration("x", "us")) == [
        "0h:0m:0s",
        "0h:31m:1s",
        "30h:5m:0s",
        None,
    ]
    assert evaluate(spark, "bigint", ticks[1:3], format_duration("x", "ns")) == [
        "0h:0m:1s",
        "0h:1m:48s",
    ]


def test_format_duration_handles_values_beyond_bigint_range(spark):
    scaled_ticks = col("x").cast("decimal(38,0)") * 1000
    assert evaluate(
        spark, "bigint", [2**63 - 1], format_duration(scaled_ticks, "us")
    ) == ["2562047788015h:12m:55s"]


def test_format_duration_rejects_unknown_unit(spark):
    with pytest.raises(ValueError, match="fortnights"):
        format_duration("x", "fortnights")


def test_format_fixed_point_rounds_half_to_even(spark):
    values = [3.125, 9.375, 0.015, 100.0, None]
    assert evaluate(spark, "double", values, format_fixed_point("x", 2)) == [
        "3.12",
        "9.38",
        "0.02",
        "100.00",
        None,
    ]


def test_format_percentage_preserves_precision(spark):
    cases = {
        "0.0000": "0.00%",
        "0.0312": "3.12%",
        "0.1000": "10.00%",
        "10.0001": "1000.01%",
        "-0.0050": "-0.50%",
    }
    assert evaluate(spark, "string", cases, format_percentage("x")) == list(
        cases.values()
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e15, 1e15).map(lambda value: float(f"{value:.15g}") + 0.0),
        min_size=30,
        max_size=60,
    )
)
@example([0.0, 1.0, 0.25, 0.1 + 0.2, 2e-7, 2e-3, -1.5, 120.0, 1e7, 2e23])
def test_format_plain_decimal_returns_shortest_form_without_exponent(spark, values):
    expected = [np.format_float_positional(value, trim="-") for value in values]
    assert evaluate(spark, "double", values, format_plain_decimal("x")) == expected


def test_hash_columns_distinguishes_null_positions_but_not_signed_zeros(spark):
    df = frame(
        spark, "a double, b double", [(1.0, None), (None, 1.0), (0.0, 1.0), (-0.0, 1.0)]
    )
    null_in_b, null_in_a, zero, negative_zero = [
        row[0] for row in df.select(hash_columns(["a", "b"])).collect()
    ]
    assert null_in_b != null_in_a
    assert zero == negative_zero
