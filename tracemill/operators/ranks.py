"""Exact ranks, medians and percentiles for groups of any size.

Spark's exact ``percentile`` holds a group's values in one task's memory. These operators rank values with a
``Timeline`` instead, which distributes a large group across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tracemill.functions.columns import named
from tracemill.functions.numbers import integer_divide
from tracemill.operators.timeline import (
    KeyAggregate,
    RowNumber,
    RunningSum,
    Timeline,
    annotate,
)
from tracemill.scratch import ensure_materialized


def percentile_rank(percent: int) -> Column:
    """Return the rank of a percentile in a group of n: ceil(percent * n / 100). 50 gives the lower median."""
    return integer_divide(col("group_size") * percent + 99, 100)


def upper_middle_rank() -> Column:
    """Return the rank of the upper median, which equals that of the lower median in an odd-sized group."""
    return integer_divide("group_size", 2) + 1


def compute_value_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: str | None = None,
    **aggregates: Column
) -> DataFrame:
    """Return ``occurrences``, ``last_rank`` and ``group_size`` for each key and distinct non-null value.

    Equal values are aggregated before the shuffle, and each row counts ``weight`` times. Group the result by
    ``keys`` and apply the aggregate expressions below.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.sum(weight or lit(1)).alias("occurrences"), *named(aggregates))
    )
    return annotate(
        counts,
        keys,
        [value_col],
        last_rank=RunningSum("occurrences"),
        group_size=KeyAggregate("occurrences"),
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Return the value at ``rank``, as an aggregate over ``compute_value_ranks`` output."""
    return F.min(when(col("last_rank") >= rank, col(value_col)))


def median_from_ranks(value_col: str) -> Column:
    """Return the mean of the two middle values, as an aggregate over ``compute_value_ranks`` output."""
    return (
        value_at_rank(value_col, percentile_rank(50)) / 2
        + value_at_rank(value_col, upper_middle_rank()) / 2
    )


def mean_from_ranks(value_col: str) -> Column:
    """Return the mean of the original rows, as an aggregate over ``compute_value_ranks`` output."""
    return F.sum(col(value_col).cast("double") * col("occurrences")) / F.sum(
        "occurrences"
    )


def mean_rank() -> Column:
    """Return the average rank of tied values for each row of ``compute_value_ranks`` output."""
    return col("last_rank") - (col("occurrences") - 1) / 2


def with_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tiebreakers: Sequence[str],
    **ranks: Column
) -> DataFrame:
    """Add ``group_size`` and one column per named rank, holding the value at that rank in the row's group.

    ``tiebreakers`` distinguish rows with equal values, so even a group of identical values can be partitioned.
    """
    df = ensure_materialized(df)
    timeline = Timeline(df, keys, [value_col, *tiebreakers])
    ranked = timeline.annotate(
        timeline.pin(df), _rank=RowNumber(), group_size=KeyAggregate(lit(1))
    )
    stats = {
        name: KeyAggregate(when(col("_rank") == rank, col(value_col)), F.max)
        for name, rank in ranks.items()
    }
    return timeline.annotate(ranked, **stats).select(*df.columns, "group_size", *ranks)
