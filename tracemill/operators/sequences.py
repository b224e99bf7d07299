"""Per-entity event sequences: state transitions, state durations and event histories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct

from tracemill.functions.columns import named
from tracemill.functions.numbers import EXACT_INTEGER, integer_divide, total
from tracemill.operators.timeline import Lead, RowNumber, Timeline


def with_next_event(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``next_<column>`` from the entity's next event, or null for its last event."""
    lead_cols = {f"next_{name}": Lead(name) for name in columns}
    return Timeline(events, keys, order_by).annotate(events, **lead_cols)


def build_state_intervals(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    next_columns: Sequence[str] = (),
    time: str | None = None,
) -> DataFrame:
    """Convert each event except an entity's last into a state interval with ``start_time`` and ``end_time``.

    ``time`` defaults to the first column of ``order_by``. Events with a null time are dropped before pairing.
    """
    time = time or order_by[0]
    paired = with_next_event(
        events.filter(col(time).isNotNull()), keys, order_by, [time, *next_columns]
    )
    intervals = paired.withColumnsRenamed(
        {time: "start_time", f"next_{time}": "end_time"}
    )
    return intervals.filter(col("end_time").isNotNull())


def compute_time_in_state(
    intervals: DataFrame, group_by: Sequence[str] = (), /, **states: Column
) -> DataFrame:
    """Sum the durations of the ``build_state_intervals`` rows matching each named condition, as exact decimals."""
    duration = col("end_time").cast("decimal(20,0)") - col("start_time")
    totals = {
        name: total(duration, condition).cast(EXACT_INTEGER)
        for name, condition in states.items()
    }
    return intervals.groupBy(*group_by).agg(*named(totals))


def is_transition(state_col: str, sources: Sequence, targets: Sequence) -> Column:
    """Return whether a ``with_next_event`` row transitions directly from one of ``sources`` to one of ``targets``."""
    return col(state_col).isin(*sources) & col(f"next_{state_col}").isin(*targets)


def event_history(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    page_size: int | None = None,
) -> DataFrame:
    """Collect each entity's events into a sorted ``history`` array, with their count and time range.

    Each array must fit in one task's memory. Set ``page_size`` to paginate the history into rows of up to
    that many events, numbered by ``page_no``, which supports entities of any size.
    """
    group_cols = list(keys)
    if page_size is not None:
        events = Timeline(events, keys, order_by).annotate(events, _place=RowNumber())
        events = events.withColumn(
            "page_no", integer_divide(col("_place") - 1, page_size) + 1
        )
        group_cols.append("page_no")
    return events.groupBy(*group_cols).agg(
        count("*").alias("event_count"),
        F.min(order_by[0]).alias("first_time"),
        F.max(order_by[0]).alias("last_time"),
        sort_array(collect_list(struct(*order_by, *value_cols))).alias("history"),
    )
