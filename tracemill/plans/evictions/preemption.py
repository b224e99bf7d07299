"""Attribute evictions to the preempting tasks.

An eviction's cause is the earliest SCHEDULE event of a different, higher-priority task on the same
machine, at most one second after the eviction.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    countDistinct,
    explode,
    explode_outer,
    lit,
    struct,
    when,
)

from tracemill.functions.numbers import period_no
from tracemill.operators.graph import find_roots
from tracemill.operators.keyed import count_per_key, first_per_key
from tracemill.operators.skew import skew_aware_join
from tracemill.operators.timeline import (
    CollectSet,
    LastNonNull,
    KeyAggregate,
    Lag,
    Timeline,
)
from tracemill.plans.common import has_event_type, filter_recorded_events
from tracemill.scratch import materialize
from tracemill.sources.logs import Trace
from tracemill.vocabulary import (
    TERMINAL_EVENTS,
    EVENT_ORDER,
    SECOND,
    TASK_KEY,
    TaskEventType,
)

CAUSE_WINDOW = SECOND

_RECORD = [*TASK_KEY, "event_time", "event_type"]
_EVENT_DETAIL_COLUMNS = ["seq", "machine_id", "priority"]


class PreemptionEvents:
    """Task events of the given types with a non-null machine and priority, deduplicated to the first arrival."""

    def __init__(self, task_events: DataFrame, *event_types: int):
        valid_events = filter_recorded_events(
            task_events, [*TASK_KEY, "machine_id", "priority"]
        ).filter(has_event_type(*event_types))
        self._placed = valid_events.select(*_RECORD, *_EVENT_DETAIL_COLUMNS)
        self.by_task = Timeline(self._placed, TASK_KEY, EVENT_ORDER)
        self.events = first_per_key(
            self.by_task.colocate(self._placed), _RECORD, ["seq"], _EVENT_DETAIL_COLUMNS
        )

    def with_causes(self, events: DataFrame, *cause_columns: str) -> DataFrame:
        """Return the evictions in ``events`` with a ``cause`` struct, which is null if no cause is found.

        Joining evictions to SCHEDULE events would be quadratic on a busy machine. Instead, each eviction is
        exploded into its own one-second bucket and the next, once per higher priority scheduled in that bucket
        (``queue``). A backward fill then finds the next SCHEDULE event at each of those priorities.
        """
        is_start = has_event_type(TaskEventType.SCHEDULE)
        priority = col("priority")
        time_bucket = period_no("event_time", CAUSE_WINDOW)
        window_cols = {"second": time_bucket, "queue": priority, "is_start": is_start}
        order = ["queue", "event_time", "is_start", "seq"]
        reverse_timeline = Timeline(
            self._placed.withColumns(window_cols), ["second", "machine_id"], order
        ).backwards()

        search_buckets = when(is_start, array(time_bucket)).otherwise(
            array(time_bucket, time_bucket + 1)
        )
        bucketed_events = reverse_timeline.annotate(
            events.withColumns(window_cols | {"second": explode(search_buckets)}),
            scheduled=CollectSet(when(is_start, priority)),
            lowest_evicted=KeyAggregate(when(~is_start, priority), F.min),
        )
        task = struct(*TASK_KEY)
        search_priorities = when(is_start, array(priority)).otherwise(
            F.filter("scheduled", lambda p: p > priority)
        )
        start_event = when(
            is_start, struct(*EVENT_ORDER, priority, task.alias("task"), *cause_columns)
        )
        exploded_events = bucketed_events.filter(
            ~is_start | (priority > col("lowest_evicted"))
        ).select(
            *_RECORD,
            *_EVENT_DETAIL_COLUMNS,
            "second",
            "is_start",
            start_event.alias("start"),
            explode_outer(search_priorities).alias("queue"),
        )
        if reverse_timeline.is_cut:
            # Evictions now have different queue values, so recompute the slice boundaries for hot buckets.
            exploded_events = materialize(exploded_events)
            reverse_timeline = Timeline(
                exploded_events, reverse_timeline.keys, order
            ).backwards()

        # If the next SCHEDULE event belongs to the evicted task, fall back to the next one from a different task.
        other_task_start = when(col("next_start.task") != task, col("next_start"))
        next_start_df = reverse_timeline.annotate(
            reverse_timeline.pin(exploded_events),
            next_start=LastNonNull("start", inclusive=False),
        )
        candidates_df = reverse_timeline.annotate(
            next_start_df, passed_on=LastNonNull(when(is_start, other_task_start))
        )
        candidate = coalesce(other_task_start, "passed_on")
        is_valid_cause = (candidate["priority"] == col("queue")) & (
            candidate["event_time"] - col("event_time") <= CAUSE_WINDOW
        )
        return (
            candidates_df.filter(~is_start)
            .groupBy(*EVENT_ORDER, *TASK_KEY, priority)
            .agg(F.min(when(is_valid_cause, candidate)).alias("cause"))
        )


def preemption_matrix(task_events: DataFrame) -> DataFrame:
    """Count evictions by victim priority and cause priority, which is null if no cause is found."""
    preemption_events = PreemptionEvents(
        task_events, TaskEventType.SCHEDULE, TaskEventType.EVICT
    )
    victim_priority_window = Window.partitionBy("victim_priority")
    return (
        preemption_events.with_causes(preemption_events.events)
        .groupBy(
            col("priority").alias("victim_priority"),
            col("cause.priority").alias("cause_priority"),
        )
        .agg(
            count("*").alias("evictions"), countDistinct("job_id").alias("victim_jobs")
        )
        .withColumn(
            "share", col("evictions") / F.sum("evictions").over(victim_priority_window)
        )
    )


def preemption_cascades(task_events: DataFrame) -> DataFrame:
    """Trace each eviction to the root of its preemption cascade.

    An eviction has a parent if the preempting task had itself just been evicted, at a strictly earlier time.
    """
    preemption_events = PreemptionEvents(
        task_events, TaskEventType.SCHEDULE, *TERMINAL_EVENTS
    )
    eviction_event = when(has_event_type(TaskEventType.EVICT), struct(*EVENT_ORDER))
    events = preemption_events.by_task.annotate(
        preemption_events.events, eviction_before=Lag(eviction_event)
    )
    attributed_evictions = preemption_events.with_causes(
        events.filter(has_event_type(TaskEventType.SCHEDULE, TaskEventType.EVICT)),
        "eviction_before",
    )

    prior_eviction = col("cause.eviction_before")
    parent_seq = when(
        prior_eviction["event_time"] < col("event_time"), prior_eviction["seq"]
    ).alias("parent_seq")
    evictions = materialize(
        attributed_evictions.select(
            "seq", *TASK_KEY, col("cause.seq").alias("cause_seq"), parent_seq
        )
    )
    descendants = find_roots(
        evictions.select("seq", "parent_seq").toDF("node", "parent")
    )
    descendants = descendants.toDF("seq", "root_seq", "depth")
    evictions_with_root = evictions.join(descendants, "seq", "left").withColumn(
        "root_seq", coalesce("root_seq", "seq")
    )
    descendant_counts = count_per_key(descendants, ["root_seq"], "descendants")
    return skew_aware_join(
        evictions_with_root, descendant_counts, ["root_seq"], "left", like=descendants
    ).select(
        *evictions.columns,
        "root_seq",
        coalesce("depth", lit(0)).cast("int").alias("depth"),
        (coalesce("descendants", lit(0)) + 1).alias("cascade_size"),
    )


def query_preemption_matrix(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Count evictions by victim priority and cause priority."""
    return preemption_matrix(Trace(spark, trace_dir).task_events())


def query_preemption_cascades(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Find cascades in which one eviction triggers the next."""
    return preemption_cascades(Trace(spark, trace_dir).task_events())
