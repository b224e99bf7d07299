"""Task state transitions and scheduling delays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from tracemill.functions.columns import named, all_not_null
from tracemill.functions.numbers import micros_to_seconds
from tracemill.functions.text import task_id
from tracemill.operators.intervals import sample_levels_at_ticks
from tracemill.operators.keyed import count_per_key, last_per_key
from tracemill.operators.markov import compute_expected_rewards
from tracemill.operators.ranks import (
    mean_from_ranks,
    percentile_rank,
    value_at_rank,
    compute_value_ranks,
)
from tracemill.operators.sequences import is_transition, with_next_event
from tracemill.operators.timeline import Lead, KeyAggregate, Timeline
from tracemill.plans.common import (
    max_event_time,
    has_known_event_type,
    has_event_type,
    filter_recorded_events,
    task_state,
)
from tracemill.sources.logs import Trace
from tracemill.vocabulary import (
    BEFORE_TRACE_START,
    TERMINAL_EVENTS,
    EVENT_ORDER,
    PENDING_EVENTS,
    RUNNING_EVENTS,
    SLOT,
    TASK_KEY,
    TaskEventType,
)

DELAY_PERCENTILES = (50, 90, 99)


def task_latest_state(task_events: DataFrame) -> DataFrame:
    """Return each task's latest event by event time, along with the resulting state."""
    event_columns = ["event_time", "event_type", "machine_id", "scheduling_class"]
    latest = last_per_key(
        filter_recorded_events(task_events, TASK_KEY),
        TASK_KEY,
        EVENT_ORDER,
        event_columns,
        event_count=count("*"),
    )
    state = task_state("event_type", otherwise="unknown")
    return latest.select(
        *TASK_KEY,
        task_id().alias("task_id"),
        *event_columns,
        state.alias("state"),
        "event_count",
    )


def task_transition_matrix(task_events: DataFrame) -> DataFrame:
    """Compute event transition counts, probabilities and mean gaps, by the source event's scheduling class."""
    events = filter_recorded_events(task_events, [*TASK_KEY, "event_type"])
    transitions = with_next_event(
        events, TASK_KEY, EVENT_ORDER, ["event_type", "event_time"]
    ).filter(all_not_null("next_event_type"))
    counts = transitions.groupBy(
        "scheduling_class",
        col("event_type").alias("from_type"),
        col("next_event_type").alias("to_type"),
    ).agg(
        count("*").alias("pair_count"),
        micros_to_seconds(avg(col("next_event_time") - col("event_time"))).alias(
            "mean_gap_s"
        ),
    )
    from_type_window = Window.partitionBy("scheduling_class", "from_type")
    probability = (
        col("pair_count") / F.sum("pair_count").over(from_type_window)
    ).alias("probability")
    return counts.select(
        "scheduling_class",
        "from_type",
        "to_type",
        "pair_count",
        probability,
        "mean_gap_s",
    )


def scheduling_delay_percentiles(task_events: DataFrame) -> DataFrame:
    """Compute exact percentiles of the submit-to-schedule delay, per scheduling class and priority.

    Update events are ignored. Submissions before the trace start are excluded because their delay is unknown.
    """
    group_keys = ["scheduling_class", "priority"]
    events = filter_recorded_events(task_events, TASK_KEY).filter(
        has_event_type(TaskEventType.SUBMIT, TaskEventType.SCHEDULE, *TERMINAL_EVENTS)
    )
    delays = (
        with_next_event(events, TASK_KEY, EVENT_ORDER, ["event_type", "event_time"])
        .filter(
            is_transition(
                "event_type", [TaskEventType.SUBMIT], [TaskEventType.SCHEDULE]
            )
        )
        .filter(col("event_time") != BEFORE_TRACE_START)
        .withColumn("delay", col("next_event_time") - col("event_time"))
    )
    percentiles = {
        f"p{p}_s": micros_to_seconds(value_at_rank("delay", percentile_rank(p)))
        for p in DELAY_PERCENTILES
    }
    return (
        compute_value_ranks(delays, group_keys, "delay")
        .groupBy(*group_keys)
        .agg(
            F.sum("occurrences").alias("wait_count"),
            micros_to_seconds(mean_from_ranks("delay")).alias("mean_s"),
            *named(percentiles),
            micros_to_seconds(F.max("delay")).alias("max_s"),
        )
    )


def task_backlog_timeline(task_events: DataFrame, step: int = SLOT) -> DataFrame:
    """Count pending and running tasks per scheduling class, sampled at intervals of ``step``."""
    events = filter_recorded_events(task_events, TASK_KEY).filter(
        has_known_event_type()
    )
    intervals = with_next_event(
        events, TASK_KEY, EVENT_ORDER, ["event_time"]
    ).withColumnsRenamed({"event_time": "start_time", "next_event_time": "end_time"})
    return sample_levels_at_ticks(
        intervals,
        ["scheduling_class"],
        step,
        max_event_time(events),
        pending_tasks=has_event_type(*PENDING_EVENTS).cast("int"),
        running_tasks=has_event_type(*RUNNING_EVENTS).cast("int"),
    )


def eventual_task_outcomes(task_events: DataFrame) -> DataFrame:
    """Compute a task's probability of finishing and its expected remaining evictions after each event type.

    Observed transitions form one Markov chain per scheduling class, using the class of each task's first event.
    """
    events = filter_recorded_events(task_events, [*TASK_KEY, "event_type"])
    annotated_events = Timeline(events, TASK_KEY, EVENT_ORDER).annotate(
        events,
        next_state=Lead("event_type"),
        first=KeyAggregate(struct(*EVENT_ORDER, "scheduling_class"), F.min),
    )
    transitions = annotated_events.select(
        "first.scheduling_class", col("event_type").alias("state"), "next_state"
    )
    state = col("state")
    next_state = col("next_state")
    rewards = {
        "finish_probability": (
            (state == TaskEventType.FINISH) & next_state.isNull()
        ).cast("double"),
        "expected_evictions": next_state.eqNullSafe(TaskEventType.EVICT).cast("double"),
    }
    transition_counts = count_per_key(
        transitions, transitions.columns, "visits"
    ).withColumns(rewards)
    outcomes = compute_expected_rewards(
        transition_counts, ["scheduling_class"], list(rewards)
    )
    return outcomes.withColumnsRenamed({"state": "event_type", "visits": "event_count"})


def query_task_latest_state(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return each task's latest event and final state."""
    return task_latest_state(Trace(spark, trace_dir).task_events())


def query_task_transition_matrix(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return transition counts and probabilities between task event types."""
    return task_transition_matrix(Trace(spark, trace_dir).task_events())


def query_scheduling_delay_percentiles(
    spark: SparkSession, trace_dir: str
) -> DataFrame:
    """Return scheduling delay percentiles by scheduling class and priority."""
    return scheduling_delay_percentiles(Trace(spark, trace_dir).task_events())


def query_task_backlog_timeline(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return pending and running task counts at five-minute intervals."""
    return task_backlog_timeline(Trace(spark, trace_dir).task_events())


def query_eventual_task_outcomes(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return the finish probability and expected remaining evictions after each event type."""
    return eventual_task_outcomes(Trace(spark, trace_dir).task_events())
