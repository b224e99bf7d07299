"""Machine availability: uptime, downtime and the impact of outages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
)

from tracemill.functions.columns import named, explode_records, all_not_null
from tracemill.functions.numbers import percent, micros_to_seconds, total, total_seconds
from tracemill.operators.intervals import (
    explode_interval_deltas,
    split_at_boundaries,
    build_step_function,
)
from tracemill.operators.keyed import union_by_name
from tracemill.operators.sequences import event_history, build_state_intervals
from tracemill.operators.timeline import LastNonNull, Lead, Lag, RunningMax, Timeline
from tracemill.plans.common import duration, is_removal, filter_recorded_events
from tracemill.plans.tasks.runs import Runs
from tracemill.sources.logs import Trace
from tracemill.vocabulary import (
    DAY,
    EVENT_ORDER,
    JOB_KEY,
    MACHINE_KEY,
    MINUTE,
    TaskEventType,
)

HISTORY_PAGE_SIZE = 1000


def build_machine_spans(machine_events: DataFrame, *attributes: str) -> DataFrame:
    """Convert each recorded event to a span from its ``start_time`` to the machine's next event, ``end_time``.

    ``end_time`` is null for the last span. Events often omit attributes, so the given ``attributes``
    are forward-filled per machine.
    """
    events = filter_recorded_events(machine_events, MACHINE_KEY)
    forward_fills = {name: LastNonNull(name) for name in attributes}
    spans = Timeline(events, MACHINE_KEY, EVENT_ORDER).annotate(
        events, end_time=Lead("event_time"), **forward_fills
    )
    return spans.withColumnRenamed("event_time", "start_time")


def machine_event_history(
    machine_events: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Collect each machine's events in time order into one nested record, or into pages of ``page_size`` events."""
    return event_history(
        machine_events.filter(all_not_null(*MACHINE_KEY)),
        MACHINE_KEY,
        EVENT_ORDER,
        ["event_type"],
        page_size,
    )


def machine_state_intervals(machine_events: DataFrame) -> DataFrame:
    """Return the running or down interval after each event, excluding each machine's final open interval."""
    return build_state_intervals(
        filter_recorded_events(machine_events, MACHINE_KEY),
        MACHINE_KEY,
        EVENT_ORDER,
        ["event_type"],
    ).select(
        "seq",
        *MACHINE_KEY,
        when(is_removal(), "down").otherwise("running").alias("state"),
        "start_time",
        "end_time",
        duration().alias("duration"),
        col("next_event_type").alias("next_type"),
    )


def machine_reliability(machine_events: DataFrame) -> DataFrame:
    """Compute each machine's availability, outage count, mean time between failures and mean time to repair.

    Consecutive removals count as one outage, which is considered repaired if any event follows it.
    """
    events = filter_recorded_events(machine_events, MACHINE_KEY).select(
        *MACHINE_KEY, *EVENT_ORDER, is_removal().alias("down")
    )
    timeline = Timeline(events, MACHINE_KEY, EVENT_ORDER)
    is_down = col("down")
    event_time = col("event_time")
    is_outage_start = is_down & ~col("down_before").eqNullSafe(True)
    window_exprs = {
        "down_before": Lag(is_down),
        "down_after": Lead(is_down),
        "until": Lead(event_time),
    }
    annotated_events = timeline.annotate(timeline.pin(events), **window_exprs)
    outages = timeline.annotate(
        annotated_events, down_since=LastNonNull(when(is_outage_start, event_time))
    )

    gap = col("until") - event_time
    running_s = total_seconds(gap, ~is_down)
    down_s = total_seconds(gap, is_down)
    repair_s = when(
        is_down & ~col("down_after"),
        micros_to_seconds(col("until") - col("down_since")),
    )
    metrics = {
        "running_s": running_s,
        "down_s": down_s,
        "outages": count_if(is_outage_start),
        "repaired_outages": count(repair_s),
        "availability": try_divide(running_s, running_s + down_s),
        "mtbf_s": try_divide(running_s, count_if(is_outage_start)),
        "mttr_s": avg(repair_s),
        "longest_outage_s": F.max(repair_s),
    }
    return outages.groupBy(*MACHINE_KEY).agg(*named(metrics))


def capacity_weighted_downtime(machine_events: DataFrame) -> DataFrame:
    """Compute downtime per day and platform, weighted by each machine's CPU capacity."""
    spans = build_machine_spans(machine_events, "capacity_cpu", "platform_id").filter(
        all_not_null("capacity_cpu")
    )
    cpu_s = col("capacity_cpu") * micros_to_seconds("overlap")
    return (
        split_at_boundaries(spans, DAY, "day_no")
        .groupBy("day_no", "platform_id")
        .agg(
            total(cpu_s, ~is_removal()).alias("cpu_s_running"),
            total(cpu_s, is_removal()).alias("cpu_s_down"),
        )
        .withColumn(
            "lost_pct", percent("cpu_s_down", col("cpu_s_running") + col("cpu_s_down"))
        )
    )


def machine_removal_impact(
    machine_events: DataFrame, task_events: DataFrame, grace_period: int = MINUTE
) -> DataFrame:
    """Compute the runs and jobs affected by each removal, and the run time lost to evictions within ``grace_period``.

    Avoids a range join between removals and runs. Each metric is a running sum that is incremented when
    a run starts to count and decremented just after it ends, then sampled at each removal time.
    """
    runs = Runs(task_events, "machine_id")
    removals = (
        filter_recorded_events(machine_events, MACHINE_KEY)
        .filter(is_removal())
        .select(*MACHINE_KEY, "event_time")
    )
    machine_runs = runs.timeline(
        [*MACHINE_KEY, *JOB_KEY], "start_time", "start_seq"
    ).annotate(
        runs.ended.filter(all_not_null(*MACHINE_KEY)),
        job_reach=RunningMax("end_time", inclusive=False),
    )

    count_columns = ["runs_hit", "jobs_hit", "runs_evicted"]

    def build_metric_span(
        metric: str, start_time: Column, lost_time: Column | None = None
    ) -> dict:
        indicators = {column: lit(int(column == metric)) for column in count_columns}
        return {
            "since": start_time,
            **indicators,
            "lost": lit(lost_time).cast("decimal(20,0)"),
        }

    # To count each job once, a run adds to jobs_hit only after the job's earlier runs on the machine have ended.
    end_time = col("end_time")
    was_evicted = col("end_type") == TaskEventType.EVICT
    spans = [
        build_metric_span("runs_hit", col("start_time")),
        build_metric_span("jobs_hit", greatest("start_time", col("job_reach") + 1)),
        build_metric_span(
            "runs_evicted",
            when(was_evicted, greatest("start_time", end_time - grace_period)),
            duration(),
        ),
    ]
    levels = {name: col(name) for name in [*count_columns, "lost"]}
    changes = union_by_name(
        machine_runs.select(*MACHINE_KEY, end_time, explode_records(spans))
        .filter(col("since") <= end_time)
        .select(*MACHINE_KEY, explode_interval_deltas("since", end_time + 1, **levels)),
        removals.select(
            *MACHINE_KEY, col("event_time").alias("time"), lit(1).alias("removals")
        ),
    )
    timeline = runs.timeline(MACHINE_KEY, "time", beside=removals)
    return (
        build_step_function(timeline.colocate(changes), timeline, list(levels))
        .filter(all_not_null("removals"))
        .select(
            *MACHINE_KEY,
            col("time").alias("removal_time"),
            *count_columns,
            micros_to_seconds("lost").alias("lost_s"),
        )
        .fillna(0, [*count_columns, "lost_s"])
    )


def query_machine_event_history(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return each machine's full event history as one nested record."""
    return machine_event_history(Trace(spark, trace_dir).machine_events())


def query_machine_event_pages(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return each machine's event history in pages of bounded size."""
    return machine_event_history(
        Trace(spark, trace_dir).machine_events(), HISTORY_PAGE_SIZE
    )


def query_machine_state_intervals(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return the running and down intervals of each machine."""
    return machine_state_intervals(Trace(spark, trace_dir).machine_events())


def query_machine_reliability(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return availability, outages and repair times per machine."""
    return machine_reliability(Trace(spark, trace_dir).machine_events())


def query_capacity_weighted_downtime(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return the CPU capacity lost to downtime per day and platform."""
    return capacity_weighted_downtime(Trace(spark, trace_dir).machine_events())


def query_machine_removal_impact(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return the number of affected runs and the run time lost for each machine removal."""
    trace = Trace(spark, trace_dir)
    return machine_removal_impact(trace.machine_events(), trace.task_events())
