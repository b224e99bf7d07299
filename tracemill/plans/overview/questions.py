"""Overview queries for a trace: CPU capacity, downtime, scheduling classes, evictions and disk usage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from tracemill.functions.columns import explode_records, all_not_null
from tracemill.functions.numbers import percent, safe_ratio
from tracemill.operators.keyed import count_per_key, first_per_key, union_by_name
from tracemill.operators.sequences import (
    is_transition,
    build_state_intervals,
    compute_time_in_state,
    with_next_event,
)
from tracemill.plans.common import is_removal
from tracemill.plans.resources.peaks import (
    request_column,
    compute_task_peaks,
    used_column,
)
from tracemill.sources.logs import Trace
from tracemill.vocabulary import (
    DISK,
    EVENT_ORDER,
    MACHINE_KEY,
    RUNNING_EVENTS,
    TASK_KEY,
    NON_EVICTION_END_EVENTS,
    Resource,
    TaskEventType,
)

DISK_COHORTS = (TaskEventType.FINISH, TaskEventType.EVICT)


def filter_complete_machine_events(machine_events: DataFrame) -> DataFrame:
    """Keep events with a machine id, event type, platform and CPU capacity. Time and memory may be null."""
    return machine_events.filter(
        all_not_null("machine_id", "event_type", "platform_id", "capacity_cpu")
    )


def cpu_capacity_distribution(
    machine_events: DataFrame, order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Count machines by CPU capacity.

    Each machine is counted once, using the capacity from its first complete event. Later changes are ignored,
    and removed machines are included. Pass ``order=["seq"]`` to select the first event by arrival order.
    """
    machines = first_per_key(
        filter_complete_machine_events(machine_events),
        MACHINE_KEY,
        order,
        ["capacity_cpu"],
    )
    return count_per_key(machines, ["capacity_cpu"], "machine_count")


def machine_downtime(
    machine_events: DataFrame, order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Compute total uptime, total downtime and the downtime percentage across all machines.

    The interval between consecutive events of a machine is downtime if it starts with a removal. Time before
    a machine's first event or after its last is excluded, and all machines are weighted equally.
    With ``order=["seq"]``, events are paired in arrival order, so a late event produces a negative duration.
    """
    intervals = build_state_intervals(
        machine_events, MACHINE_KEY, order, time="event_time"
    )
    totals = compute_time_in_state(
        intervals, time_running=~is_removal(), time_down=is_removal()
    )
    return totals.withColumn(
        "lost_pct", percent("time_down", col("time_running") + col("time_down"))
    )


def scheduling_class_distribution(
    job_events: DataFrame, task_events: DataFrame
) -> DataFrame:
    """Count the combined job and task events in each scheduling class."""
    classes = union_by_name(
        job_events.select("scheduling_class"), task_events.select("scheduling_class")
    )
    return count_per_key(
        classes.filter(all_not_null("scheduling_class")),
        ["scheduling_class"],
        "event_count",
    )


def count_evictions(
    task_events: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Count, per group, direct transitions from running to an eviction and to other terminal events.

    Counts are per run, so a task can be counted many times. Each run is grouped by the values the task
    had while running. Failures and runs that never end are excluded from both counts.
    """
    transitions = with_next_event(task_events, TASK_KEY, order, ["event_type"])
    return transitions.groupBy(*group_keys).agg(
        count_if(
            is_transition("event_type", RUNNING_EVENTS, [TaskEventType.EVICT])
        ).alias("evicted"),
        count_if(
            is_transition("event_type", RUNNING_EVENTS, NON_EVICTION_END_EVENTS)
        ).alias("non_evicted"),
    )


def with_eviction_probability(counts: DataFrame) -> DataFrame:
    """Add ``eviction_probability`` to the output of ``count_evictions``, using 0 for groups with no counted runs."""
    ended_runs = col("evicted") + col("non_evicted")
    return counts.withColumn("eviction_probability", safe_ratio("evicted", ended_runs))


def eviction_probability(task_events: DataFrame) -> DataFrame:
    """Compute the probability that a run ends in eviction for every scheduling class in the log."""
    return with_eviction_probability(count_evictions(task_events, ["scheduling_class"]))


def usage_by_outcome(
    task_events: DataFrame,
    task_usage: DataFrame,
    resource: Resource,
    event_types: Sequence[int],
) -> DataFrame:
    """Compute, per event type, the mean ratio of peak usage to request for tasks with an event of that type.

    Uses the maximum request across the task's events of that type. A task can belong to several cohorts.
    Ratios are not capped, a zero request gives 0, and an empty cohort reports 0.
    """
    peaks = compute_task_peaks(task_events, task_usage, [resource], event_types)

    def build_cohort_metrics(event_type: int) -> dict:
        peak_usage = col(used_column(resource))
        ratio = when(
            peak_usage.isNotNull(),
            safe_ratio(peak_usage, request_column(resource, event_type)),
        )
        return {
            "event_type": lit(event_type),
            "task_count": count(ratio),
            "avg_ratio": coalesce(avg(ratio), lit(0.0)),
        }

    return peaks.agg(explode_records(map(build_cohort_metrics, event_types)))


def disk_usage_by_outcome(
    task_events: DataFrame,
    task_usage: DataFrame,
    event_types: Sequence[int] = DISK_COHORTS,
) -> DataFrame:
    """Compute the mean ratio of peak to requested disk by outcome, by default for finished and evicted tasks."""
    return usage_by_outcome(task_events, task_usage, DISK, event_types)


def query_cpu_capacity_distribution(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return the number of machines per CPU capacity."""
    return cpu_capacity_distribution(Trace(spark, trace_dir).machine_events())


def query_machine_downtime(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return total uptime, total downtime and the downtime percentage."""
    return machine_downtime(Trace(spark, trace_dir).machine_events())


def query_scheduling_class_distribution(
    spark: SparkSession, trace_dir: str
) -> DataFrame:
    """Return the number of job and task events per scheduling class."""
    trace = Trace(spark, trace_dir)
    return scheduling_class_distribution(trace.job_events(), trace.task_events())


def query_eviction_probability(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return the probability that a run ends in eviction, per scheduling class."""
    return eviction_probability(Trace(spark, trace_dir).task_events())


def query_disk_usage_by_outcome(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return the ratio of used to requested disk for finished and for evicted tasks."""
    trace = Trace(spark, trace_dir)
    return disk_usage_by_outcome(trace.task_events(), trace.task_usage())
