"""Helpers for formatting IDs, numbers and durations in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    concat,
    concat_ws,
    format_string,
    get,
    length,
    lit,
    overlay,
    printf,
    regexp_replace,
    repeat,
    rpad,
    sequence,
    substring_index,
    transform,
    translate,
    when,
)

from tracemill.functions.columns import as_column
from tracemill.functions.numbers import integer_divide
from tracemill.vocabulary import TASK_KEY

TICKS_PER_SECOND = {"s": 1, "ms": 10**3, "us": 10**6, "ns": 10**9}

# Hours, minutes and seconds without zero padding. Hours do not wrap at 24.
DURATION_FORMAT = "%dh:%dm:%ds"

# 17 significant digits are enough to round-trip any double.
_DOUBLE_DIGITS = 17


def task_id() -> Column:
    """Build a task ID for display, such as ``10_3``. Use the two key columns for grouping and joins."""
    return concat_ws("_", *TASK_KEY)


def format_duration(ticks: Column | str, unit: str) -> Column:
    """Format a duration measured in ``unit``, truncating to whole seconds, e.g. ``30h:5m:0s``."""
    if unit not in TICKS_PER_SECOND:
        raise ValueError(
            f"unknown time unit {unit!r}; choose from {', '.join(TICKS_PER_SECOND)}"
        )
    ticks = as_column(ticks)
    second = TICKS_PER_SECOND[unit]
    minute, hour = 60 * second, 3600 * second
    parts = (
        integer_divide(ticks, hour),
        integer_divide(ticks % hour, minute),
        integer_divide(ticks % minute, second),
    )
    return when(ticks.isNotNull(), format_string(DURATION_FORMAT, *parts))


def format_fixed_point(value: Column | str, scale: int) -> Column:
    """Format a double with exactly ``scale`` decimal places, rounding half to even and preserving nulls."""
    value = as_column(value)
    return when(value.isNotNull(), format_string(f"%.{scale}f", bround(value, scale)))


def format_percentage(fraction_text: Column | str) -> Column:
    """Format ``0.1250`` as ``12.50%``. Shifting the decimal point instead of multiplying preserves precision."""
    return regexp_replace(
        regexp_replace(fraction_text, r"\.(\d\d)(\d+)", "$1.$2%"),
        r"^(-?)0+(?=\d)",
        "$1",
    )


def format_plain_decimal(value: Column | str) -> Column:
    """Format a double as the shortest decimal that round-trips, without an exponent: ``1``, ``0.0000002``."""
    value = as_column(value)
    abs_value = F.abs(value)

    def format_scientific(precision: Column) -> Column:
        return printf(concat(lit("%."), precision.cast("string"), lit("e")), abs_value)

    def expand_exponent(scientific: Column) -> Column:
        digits = translate(substring_index(scientific, "e", 1), ".", "")
        decimal_pos = substring_index(scientific, "e", -1).cast("int") + 1
        return (
            when(
                decimal_pos <= 0,
                concat(lit("0."), repeat(lit("0"), -decimal_pos), digits),
            )
            .when(decimal_pos >= length(digits), rpad(digits, decimal_pos, "0"))
            .otherwise(overlay(digits, lit("."), decimal_pos + 1, 0))
        )

    candidates = transform(sequence(lit(0), lit(_DOUBLE_DIGITS - 1)), format_scientific)
    exact_matches = F.filter(
        candidates, lambda text: text.try_cast("double") == abs_value
    )
    return concat(
        when(value < 0, "-").otherwise(""),
        get(transform(exact_matches, expand_exponent), 0),
    )
