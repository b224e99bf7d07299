"""Arithmetic helpers that preserve 64-bit timestamp precision and handle division by zero in ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    covar_pop,
    lit,
    stddev_pop,
    try_add,
    try_divide,
    when,
)

from tracemill.functions.columns import as_column
from tracemill.vocabulary import SECOND

# Avoids overflow when summing microseconds over many rows; a bigint holds only 292,000 years.
EXACT_INTEGER = "decimal(38,0)"


def integer_divide(value: Column | str, divisor: int) -> Column:
    """Divide and truncate towards zero. Unlike ``/``, this avoids casting to double."""
    return call_function("div", as_column(value), lit(divisor))


def period_no(time: Column | str, period_length: int) -> Column:
    """Return the index of the period containing ``time``: floor(time / period_length), even for negative times."""
    time = as_column(time)
    return integer_divide(time, period_length) - (time % period_length < 0).cast("long")


def ceil_period_no(time: Column | str, period_length: int) -> Column:
    """Return the index of the first period boundary at or after ``time``: ceil(time / period_length)."""
    time = as_column(time)
    return integer_divide(time, period_length) + (time % period_length > 0).cast("long")


def saturating_add(time: Column | str, offset: int) -> Column:
    """Add ``offset`` to a non-null timestamp, clamping the result to the bigint range."""
    return coalesce(
        try_add(as_column(time), lit(offset)),
        lit(2**63 - 1 if offset > 0 else -(2**63)),
    )


def micros_to_seconds(microseconds: Column | str) -> Column:
    """Convert microseconds to seconds as a double."""
    return as_column(microseconds).cast("double") / SECOND


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is 0."""
    denominator = as_column(denominator)
    return when(denominator == 0, 0.0).otherwise(as_column(numerator) / denominator)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, or null if it is undefined because the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double") * 100, as_column(denominator).cast("double")
    )


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null if there are none."""
    value = as_column(value)
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def total_seconds(microseconds: Column | str, where: Column | None = None) -> Column:
    """Sum durations with ``total`` and convert to seconds. Values are summed as doubles to avoid overflow."""
    return total(as_column(microseconds).cast("double"), where) / SECOND


def correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation as an aggregate, returning null if either column is constant."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )
