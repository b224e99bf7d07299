"""Task runs: the intervals from a task's SCHEDULE event to its terminal event.

Only SCHEDULE and terminal events are considered. A SCHEDULE event starts a run if it is directly followed
by a terminal event or is the task's latest event. One followed by another SCHEDULE event is either a
duplicate or missing its terminal event, and is dropped. A task's runs therefore never overlap.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, try_divide, when

from tracemill.functions.columns import named, all_not_null
from tracemill.functions.numbers import micros_to_seconds, total, total_seconds
from tracemill.operators.intervals import (
    Limbs,
    explode_interval_deltas,
    build_step_function,
)
from tracemill.operators.keyed import union_by_name
from tracemill.operators.ranks import (
    percentile_rank,
    upper_middle_rank,
    with_order_statistics,
)
from tracemill.operators.timeline import LastNonNull, Lead, Lag, RowNumber, Timeline
from tracemill.plans.common import (
    duration,
    fingerprint_usage_periods,
    has_event_type,
    filter_recorded_events,
)
from tracemill.scratch import new_scratch_path
from tracemill.sources.logs import Trace
from tracemill.sources.sinks import write_result
from tracemill.vocabulary import (
    BEFORE_TRACE_START,
    CPU,
    TERMINAL_EVENTS,
    EVENT_ORDER,
    JOB_KEY,
    TASK_KEY,
    TaskEventType,
)


class Runs:
    """Task runs derived from a task event log.

    ``all`` contains the task key, ``start_seq``, ``start_time``, ``end_time``, ``end_type`` and the SCHEDULE
    event's ``start_columns``; ``ended`` excludes open runs. The ``by_task`` timeline orders either
    without an extra shuffle, and ``events`` holds the source SCHEDULE and terminal events.
    """

    def __init__(self, task_events: DataFrame, *start_columns: str):
        self.events = (
            filter_recorded_events(task_events, TASK_KEY)
            .filter(has_event_type(TaskEventType.SCHEDULE, *TERMINAL_EVENTS))
            .select(*TASK_KEY, *EVENT_ORDER, "event_type", *start_columns)
        )
        timeline = Timeline(self.events, TASK_KEY, EVENT_ORDER)
        self.by_task = timeline.ordered_by("start_time", "start_seq")
        self.all = (
            timeline.annotate(
                timeline.pin(self.events),
                end_time=Lead("event_time"),
                end_type=Lead("event_type"),
            )
            .filter(
                has_event_type(TaskEventType.SCHEDULE)
                & ~col("end_type").eqNullSafe(TaskEventType.SCHEDULE)
            )
            .withColumnsRenamed({"event_time": "start_time", "seq": "start_seq"})
            .drop("event_type")
        )
        self.ended = self.all.filter(all_not_null("end_type"))

    def timeline(
        self, keys: list[str], *order_columns: str, beside: DataFrame | None = None
    ) -> Timeline:
        """Build a timeline for rows derived from the runs, ordered by time and optionally the start event's ``seq``.

        Hot keys are detected from the events to avoid computing the runs just to sample them. ``beside``
        provides the keys and ``event_time`` of any additional rows that will share the timeline.
        """
        events = self.events if beside is None else union_by_name(self.events, beside)
        return Timeline(
            events.filter(all_not_null(*keys)), keys, EVENT_ORDER[: len(order_columns)]
        ).ordered_by(*order_columns)


def task_runs(task_events: DataFrame) -> DataFrame:
    """Return all runs, numbered within each task. Open runs have a null end and duration."""
    start_columns = ["machine_id", "scheduling_class", "priority"]
    runs = Runs(task_events, *start_columns)
    return runs.by_task.annotate(runs.all, run_no=RowNumber()).select(
        "start_seq",
        *TASK_KEY,
        col("run_no").cast("int"),
        *start_columns,
        "start_time",
        "end_time",
        "end_type",
        duration().alias("duration"),
    )


def crash_loops(task_events: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of consecutive failed runs per task, along with the outcome of the run after each streak."""
    runs = Runs(task_events, "machine_id")
    annotated_runs = runs.by_task.annotate(
        runs.ended, before=Lag("end_type"), after=Lead("end_type")
    )
    failed_runs = annotated_runs.filter(col("end_type") == TaskEventType.FAIL)
    is_streak_start = ~col("before").eqNullSafe(TaskEventType.FAIL)
    return (
        runs.by_task.annotate(
            failed_runs, first_seq=LastNonNull(when(is_streak_start, col("start_seq")))
        )
        .groupBy("first_seq", *TASK_KEY)
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            count("*").alias("failures"),
            countDistinct("machine_id").alias("machine_count"),
            F.max(when(col("after") != TaskEventType.FAIL, col("after"))).alias(
                "next_end_type"
            ),
        )
        .filter(col("failures") >= min_failures)
    )


def straggler_runs(
    task_events: DataFrame, min_runs: int = 5, percent_of_median: int = 150
) -> DataFrame:
    """Find finished runs longer than ``percent_of_median`` percent of their job's median finished run duration."""
    finished_runs = (
        Runs(task_events, "machine_id")
        .ended.filter(
            (col("start_time") > BEFORE_TRACE_START)
            & (col("end_type") == TaskEventType.FINISH)
        )
        .select("start_seq", *TASK_KEY, "machine_id", duration().alias("duration"))
    )
    runs_with_stats = with_order_statistics(
        finished_runs,
        JOB_KEY,
        "duration",
        ["start_seq"],
        lower=percentile_rank(50),
        upper=upper_middle_rank(),
    )
    # Use exact integer arithmetic so rounding cannot flag a run that is exactly at the threshold.
    twice_median = col("lower").cast("decimal(20,0)") + col("upper")
    is_straggler = (
        col("duration").cast("decimal(20,0)") * 200 > twice_median * percent_of_median
    )
    return (
        runs_with_stats.filter((col("group_size") >= min_runs) & is_straggler)
        .select(
            "start_seq",
            *TASK_KEY,
            "machine_id",
            micros_to_seconds("duration").alias("duration_s"),
            (micros_to_seconds(twice_median) / 2).alias("median_s"),
        )
        .withColumn("slowdown", try_divide("duration_s", "median_s"))
    )


def run_cpu_usage(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Compute the CPU seconds used by each ended run, or null for runs with no measurements.

    Uses a sweep line over each task's runs and measurements. The active run and the total CPU rate are
    constant between consecutive change points, which avoids a range join of runs to measurements.
    """
    runs = Runs(task_events, "scheduling_class")
    measurements = fingerprint_usage_periods(
        task_usage.filter(all_not_null(*TASK_KEY, CPU.measure)), *TASK_KEY, CPU.measure
    )
    # When run boundaries share a timestamp, sort the continuing run last so it is the one forward-filled.
    timeline = runs.timeline(
        TASK_KEY,
        "time",
        beside=measurements.withColumnRenamed("start_time", "event_time"),
    )
    timeline = timeline.ordered_by("time", "goes_on", "start_seq")
    ended_runs = runs.ended.select(
        *TASK_KEY, "start_seq", "start_time", "end_time", "scheduling_class", "end_type"
    )
    cpu_rate = Limbs(task_usage, CPU.measure)
    is_run = all_not_null("start_seq")
    levels = {
        "runs": is_run.cast("int"),
        "measurements": (~is_run).cast("int"),
        **cpu_rate.split(),
    }
    periods = (
        timeline.ordered_by("start_time")
        .colocate(union_by_name(measurements, ended_runs))
        .distinct()
    )
    deltas = timeline.colocate(_build_period_deltas(periods, levels))

    segment_duration = col("until") - col("time")
    is_measured = (
        (col("runs") > 0) & (col("measurements") > 0) & (col("until") > col("time"))
    )
    return (
        build_step_function(
            deltas, timeline, list(levels), run=LastNonNull("start_seq")
        )
        .filter(all_not_null("run"))
        .groupBy(col("run").alias("start_seq"), *TASK_KEY)
        .agg(
            F.max("scheduling_class").cast("int").alias("scheduling_class"),
            F.max("end_type").cast("int").alias("end_type"),
            F.max("duration").alias("duration"),
            F.sum(
                when(
                    is_measured, cpu_rate.total() * micros_to_seconds(segment_duration)
                )
            ).alias("cpu_s"),
        )
    )


def _build_period_deltas(periods: DataFrame, levels: dict[str, Column]) -> DataFrame:
    """Explode each run and measurement into start and end deltas. A run's start row also carries its attributes."""
    run_attributes = {
        "scheduling_class": col("scheduling_class"),
        "end_type": col("end_type"),
        "duration": duration(),
    }
    is_run_start = col("runs") > 0
    return periods.select(
        "*", explode_interval_deltas("start_time", "end_time", **levels)
    ).select(
        *TASK_KEY,
        "time",
        (is_run_start & (col("end_time") > col("time"))).alias("goes_on"),
        "start_seq",
        *levels,
        *named(
            {name: when(is_run_start, value) for name, value in run_attributes.items()}
        ),
    )


def cpu_time_by_run_outcome(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Aggregate run CPU time by scheduling class and terminal event type."""
    class_cpu_s = F.sum("cpu_s").over(Window.partitionBy("scheduling_class"))
    return (
        run_cpu_usage(task_events, task_usage)
        .groupBy("scheduling_class", "end_type")
        .agg(
            count("*").alias("run_count"),
            count("cpu_s").alias("measured_runs"),
            total_seconds("duration").alias("run_s"),
            total("cpu_s").alias("cpu_s"),
        )
        .withColumn("cpu_share", try_divide("cpu_s", class_cpu_s))
    )


def query_task_runs(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Write all task runs to a table and return it."""
    return write_result(
        task_runs(Trace(spark, trace_dir).task_events()),
        new_scratch_path(spark, "task_runs"),
    )


def query_crash_loops(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return streaks of consecutive failed runs per task."""
    return crash_loops(Trace(spark, trace_dir).task_events())


def query_straggler_runs(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return finished runs that were much slower than their job's median."""
    return straggler_runs(Trace(spark, trace_dir).task_events())


def query_run_cpu_usage(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return the CPU seconds consumed by each run."""
    trace = Trace(spark, trace_dir)
    return run_cpu_usage(trace.task_events(), trace.task_usage())


def query_cpu_time_by_run_outcome(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return CPU time by scheduling class and run outcome."""
    trace = Trace(spark, trace_dir)
    return cpu_time_by_run_outcome(trace.task_events(), trace.task_usage())
