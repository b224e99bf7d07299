"""Integrity checks that detect missing and duplicate records in the logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, expr, lit, when

from tracemill.functions.columns import named, explode_records, all_not_null
from tracemill.operators.intervals import merge_intervals
from tracemill.operators.keyed import union_by_name, sum_per_key
from tracemill.operators.timeline import Lag, Timeline
from tracemill.plans.common import (
    has_known_event_type,
    has_event_type,
    filter_recorded_events,
    task_state,
)
from tracemill.sources.logs import Trace
from tracemill.vocabulary import (
    TERMINAL_EVENTS,
    EVENT_ORDER,
    JOB_KEY,
    MACHINE_KEY,
    TASK_KEY,
    TaskEventType,
)

# Task state machine: the valid event types in each state.
ALLOWED_EVENTS = {
    "new": [TaskEventType.SUBMIT],
    "pending": [
        TaskEventType.SCHEDULE,
        TaskEventType.FAIL,
        TaskEventType.KILL,
        TaskEventType.LOST,
        TaskEventType.UPDATE_PENDING,
    ],
    "running": [*TERMINAL_EVENTS, TaskEventType.UPDATE_RUNNING],
    "dead": [TaskEventType.SUBMIT],
}


def orphan_references(
    machine_events: DataFrame,
    job_events: DataFrame,
    task_events: DataFrame,
    task_usage: DataFrame,
) -> DataFrame:
    """Find jobs, machines and tasks referenced in one log but missing from another, which an inner join would drop."""
    one = lit(1)
    definition_count = col("defined")
    reference_count = col("mentions")

    def select_counters(
        df: DataFrame, keys: list[str], **counters: Column
    ) -> DataFrame:
        return df.filter(all_not_null(*keys)).select(*keys, *named(counters))

    def report_violations(
        counter_dfs: list[DataFrame], keys: list[str], **checks: Column
    ) -> DataFrame:
        violations = explode_records(
            {"problem": lit(name), "row_count": row_count}
            for name, row_count in checks.items()
        )
        return (
            sum_per_key(union_by_name(*counter_dfs), keys)
            .select(*keys, violations)
            .filter(col("row_count") > 0)
            .select("problem", concat_ws("_", *keys).alias("entity_id"), "row_count")
        )

    job_counters = [
        select_counters(job_events, JOB_KEY, defined=one),
        select_counters(task_events, JOB_KEY, mentions=one),
    ]
    machine_counters = [
        select_counters(machine_events, MACHINE_KEY, defined=one),
        select_counters(task_events, MACHINE_KEY, mentions=one),
        select_counters(task_usage, MACHINE_KEY, mentions=one),
    ]
    task_counters = [
        select_counters(
            task_events,
            TASK_KEY,
            defined=one,
            starts=has_event_type(TaskEventType.SCHEDULE).cast("int"),
        ),
        select_counters(task_usage, TASK_KEY, mentions=one),
    ]
    orphan_count = when(definition_count.isNull(), reference_count)
    return union_by_name(
        report_violations(job_counters, JOB_KEY, job_unknown=orphan_count),
        report_violations(machine_counters, MACHINE_KEY, machine_unknown=orphan_count),
        report_violations(
            task_counters,
            TASK_KEY,
            task_unknown=orphan_count,
            task_unmeasured=when(reference_count.isNull(), col("starts")),
        ),
    )


def illegal_task_transitions(task_events: DataFrame) -> DataFrame:
    """Find task events that are not allowed in the state set by the task's previous event."""
    events = (
        filter_recorded_events(task_events, TASK_KEY)
        .filter(has_known_event_type())
        .select("seq", *TASK_KEY, "event_time", "event_type")
    )
    with_prior_event = Timeline(events, TASK_KEY, EVENT_ORDER).annotate(
        events, prior_type=Lag("event_type"), prior_time=Lag("event_time")
    )
    is_allowed = lit(False)
    for state, event_types in ALLOWED_EVENTS.items():
        is_allowed |= (col("prior_state") == state) & has_event_type(*event_types)
    is_duplicate = expr("prior_type <=> event_type AND prior_time <=> event_time")
    return (
        with_prior_event.withColumn(
            "prior_state", task_state("prior_type", otherwise="new")
        )
        .filter(~is_allowed)
        .select(
            *events.columns,
            "prior_state",
            "prior_type",
            is_duplicate.alias("is_repeat")
        )
    )


def usage_coverage_gaps(task_usage: DataFrame) -> DataFrame:
    """Merge each task's measurement periods into contiguous intervals and report gaps and overlaps."""
    period_columns = ["start_time", "end_time"]
    periods = task_usage.filter(
        all_not_null(*TASK_KEY) & (col("end_time") > col("start_time"))
    ).select(*TASK_KEY, *period_columns)
    timeline = Timeline(periods, TASK_KEY, period_columns)
    return merge_intervals(
        timeline.colocate(periods).distinct(), timeline, period_count=count("*")
    )


def query_orphan_references(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return ids that are referenced in one log but missing from another."""
    trace = Trace(spark, trace_dir)
    return orphan_references(
        trace.machine_events(),
        trace.job_events(),
        trace.task_events(),
        trace.task_usage(),
    )


def query_illegal_task_transitions(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return task events that violate the task state machine."""
    return illegal_task_transitions(Trace(spark, trace_dir).task_events())


def query_usage_coverage_gaps(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return contiguous measurement intervals per task, with gaps and overlaps."""
    return usage_coverage_gaps(Trace(spark, trace_dir).task_usage())
