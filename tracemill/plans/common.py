"""Log transformations and column expressions shared across analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit, when

from tracemill.functions.columns import hash_columns, all_not_null
from tracemill.functions.numbers import period_no
from tracemill.operators.keyed import first_per_key, max_per_key, sum_per_key
from tracemill.operators.skew import preaggregate_hot_keys
from tracemill.sources.schemas import TASK_USAGE, LogSchema
from tracemill.vocabulary import (
    AFTER_TRACE_END,
    TERMINAL_EVENTS,
    JOB_KEY,
    PENDING_EVENTS,
    RUNNING_EVENTS,
    SLOT,
    TASK_KEY,
    MachineEventType,
    TaskEventType,
)


def filter_recorded_events(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Keep events with non-null ``keys`` and an ``event_time`` no later than the end of the trace."""
    return events.filter(
        all_not_null(*keys, "event_time") & (col("event_time") < AFTER_TRACE_END)
    )


def has_event_type(*event_types: int) -> Column:
    """Return true for events of any of the given types."""
    return col("event_type").isin(*event_types)


def has_known_event_type() -> Column:
    """Return true for job and task events with a valid event type."""
    return col("event_type").between(TaskEventType.SUBMIT, TaskEventType.UPDATE_RUNNING)


def is_removal(event_type_col: str = "event_type") -> Column:
    """Return true for machine REMOVE events. Any other event type, including null, leaves the machine up."""
    return col(event_type_col).eqNullSafe(MachineEventType.REMOVE)


def task_state(event_type_col: str, otherwise: str) -> Column:
    """Map an event type to the resulting task state."""
    event_type = col(event_type_col)
    return (
        when(event_type.isin(PENDING_EVENTS), "pending")
        .when(event_type.isin(RUNNING_EVENTS), "running")
        .when(event_type.isin(TERMINAL_EVENTS), "dead")
        .otherwise(otherwise)
    )


def duration() -> Column:
    """Return the time from ``start_time`` to ``end_time`` in microseconds."""
    return col("end_time") - col("start_time")


def max_event_time(events: DataFrame) -> Column:
    """Return the maximum ``event_time`` as a scalar subquery."""
    return events.agg(F.max("event_time")).scalar()


def get_first_job_attribute(job_events: DataFrame, col_name: str) -> DataFrame:
    """Return each job's first non-null value of ``col_name``, in arrival order."""
    return first_per_key(
        job_events.filter(all_not_null("job_id", col_name)),
        JOB_KEY,
        ["seq"],
        [col_name],
    )


def get_dedup_keys(schema: LogSchema) -> dict[str, Column | str]:
    """Return the deduplication key columns for an event log, under names shared by all event logs.

    The fingerprint only needs to distinguish records with the same entity and event time.
    """
    entity_id, sub_id, *_ = *schema.entity, lit(0)
    fingerprint = hash_columns(
        name for name in schema.columns if name not in [*schema.entity, "event_time"]
    )
    return {
        "event_time": "event_time",
        "id": entity_id,
        "sub_id": sub_id,
        "other_columns": fingerprint,
    }


def deduplicate_usage_periods(task_usage: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate usage rows with a positive duration and return their start time, end time and ``columns``.

    The remaining columns are only needed to distinguish otherwise identical rows, so they are shuffled
    as a single fingerprint instead of a dozen doubles.
    """
    return (
        fingerprint_usage_periods(task_usage, *columns).distinct().drop("other_columns")
    )


def fingerprint_usage_periods(task_usage: DataFrame, *columns: str) -> DataFrame:
    """Return the fingerprinted rows used by ``deduplicate_usage_periods``, including duplicates."""
    selected_cols = ["start_time", "end_time", *columns]
    fingerprint = hash_columns(
        name for name in TASK_USAGE.columns if name not in selected_cols
    )
    return task_usage.filter(col("end_time") > col("start_time")).select(
        *selected_cols, fingerprint.alias("other_columns")
    )


def assign_usage_slots(task_usage: DataFrame) -> DataFrame:
    """Keep CPU measurements with a known task and machine, and add the five-minute ``slot_no`` they start in."""
    valid_usage = task_usage.filter(
        all_not_null("start_time", "machine_id", *TASK_KEY, "mean_cpu_usage_rate")
    )
    return valid_usage.withColumn("slot_no", period_no("start_time", SLOT))


def compute_machine_slot_loads(task_usage: DataFrame) -> DataFrame:
    """Compute ``task_count`` and ``cpu_load`` (the sum of each task's maximum CPU rate) per machine and slot.

    A task is rarely measured twice in a slot, so grouping by task and then by slot would shuffle nearly every
    row twice. Instead, both steps share one shuffle and one sort. Only slots too large for a window are
    pre-aggregated, each passing through as a single row.
    """
    slot_key = ["machine_id", "slot_no"]
    metric_cols = ["task_count", "cpu_load"]
    cpu_rates = assign_usage_slots(task_usage).select(
        *slot_key,
        *TASK_KEY,
        lit(1).alias("task_count"),
        col("mean_cpu_usage_rate").alias("cpu_load"),
    )
    cpu_rates = preaggregate_hot_keys(
        cpu_rates,
        slot_key,
        lambda hot_df: sum_per_key(
            max_per_key(hot_df, [*slot_key, *TASK_KEY]).drop(*TASK_KEY), slot_key
        ),
    )

    # With this ordering, each task's last row has its maximum rate and each slot's last row has the slot totals.
    slot_window = Window.partitionBy(*slot_key).orderBy(*TASK_KEY, "cpu_load")
    running_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_last_in_slot = col("next_job_id").isNull()
    is_last_in_task = is_last_in_slot | expr(
        "next_job_id != job_id OR next_task_index != task_index"
    )
    return (
        cpu_rates.withColumns(
            {f"next_{name}": lead(name).over(slot_window) for name in TASK_KEY}
        )
        .filter(is_last_in_task)
        .withColumns({name: F.sum(name).over(running_window) for name in metric_cols})
        .filter(is_last_in_slot)
        .select(*slot_key, *metric_cols)
    )
