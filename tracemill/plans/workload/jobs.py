"""Job counts, per-job summaries and recurring job detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, when

from tracemill.functions.columns import all_not_null
from tracemill.functions.numbers import percent, integer_divide, micros_to_seconds
from tracemill.operators.keyed import first_per_key, union_by_name
from tracemill.operators.ranks import percentile_rank, with_order_statistics
from tracemill.operators.timeline import Lag, annotate
from tracemill.plans.common import has_event_type, filter_recorded_events
from tracemill.scratch import ensure_materialized
from tracemill.sources.logs import Trace
from tracemill.vocabulary import (
    BEFORE_TRACE_START,
    TERMINAL_EVENTS,
    EVENT_ORDER,
    JOB_KEY,
    TASK_KEY,
    TaskEventType,
)


def jobs_and_tasks_per_class(
    job_events: DataFrame, task_events: DataFrame
) -> DataFrame:
    """Count distinct jobs and tasks by the first scheduling class assigned to each."""

    def get_first_classes(
        events: DataFrame, keys: list[str], flag_column: str
    ) -> DataFrame:
        valid_events = events.filter(
            all_not_null(*keys, "scheduling_class")
        ).withColumn("undated", ~all_not_null("event_time"))
        first_events = first_per_key(
            valid_events, keys, ["undated", *EVENT_ORDER], ["scheduling_class"]
        )
        return first_events.select("scheduling_class", lit(True).alias(flag_column))

    all_classes = union_by_name(
        job_events.select("scheduling_class"), task_events.select("scheduling_class")
    )
    counts = ensure_materialized(
        union_by_name(
            get_first_classes(job_events, JOB_KEY, "job"),
            get_first_classes(task_events, TASK_KEY, "task"),
            all_classes,
        )
        .filter(all_not_null("scheduling_class"))
        .groupBy("scheduling_class")
        .agg(count("job").alias("job_count"), count("task").alias("task_count"))
    )
    totals = counts.agg(
        struct(F.sum("job_count").alias("jobs"), F.sum("task_count").alias("tasks"))
    ).scalar()
    return counts.withColumns(
        {
            "job_pct": percent("job_count", totals["jobs"]),
            "task_pct": percent("task_count", totals["tasks"]),
        }
    )


def job_summary(
    job_events: DataFrame, task_events: DataFrame, task_usage: DataFrame
) -> DataFrame:
    """Return one row per job with its owner, timestamps, outcome, task counts and peak memory."""
    attribute_columns = ["user_name", "scheduling_class", "logical_job_name"]
    jobs = first_per_key(
        filter_recorded_events(job_events, JOB_KEY),
        JOB_KEY,
        EVENT_ORDER,
        attribute_columns,
        submit_time=F.min(
            when(has_event_type(TaskEventType.SUBMIT), col("event_time"))
        ),
        schedule_time=F.min(
            when(has_event_type(TaskEventType.SCHEDULE), col("event_time"))
        ),
        last=F.max(struct(*EVENT_ORDER, "event_type")),
    )
    task_stats = (
        task_events.filter(all_not_null(*TASK_KEY))
        .groupBy(*TASK_KEY)
        .agg(
            bool_or(has_event_type(TaskEventType.EVICT)).alias("evicted"),
            bool_or(has_event_type(TaskEventType.FINISH)).alias("finished"),
        )
        .groupBy(*JOB_KEY)
        .agg(
            count("*").alias("task_count"),
            count_if("evicted").alias("evicted_tasks"),
            count_if("finished").alias("finished_tasks"),
        )
    )
    peak_memory = task_usage.groupBy(*JOB_KEY).agg(
        F.max("max_memory_usage").alias("peak_memory")
    )

    count_columns = ["task_count", "evicted_tasks", "finished_tasks"]
    terminal_event = when(col("last.event_type").isin(TERMINAL_EVENTS), col("last"))
    return (
        jobs.join(task_stats, JOB_KEY, "left")
        .join(peak_memory, JOB_KEY, "left")
        .fillna(0, count_columns)
        .select(
            *JOB_KEY,
            *attribute_columns,
            "submit_time",
            "schedule_time",
            terminal_event["event_time"].alias("end_time"),
            terminal_event["event_type"].alias("end_type"),
            *count_columns,
            "peak_memory",
        )
    )


def recurring_jobs(job_events: DataFrame, min_jobs: int = 4) -> DataFrame:
    """Find logical jobs that are submitted repeatedly and flag the periodic ones.

    A gap between submissions is regular if it is within 10% of the logical job's median gap. A logical job
    is periodic if its median gap is positive and at least 80% of its gaps are regular.
    """
    group_keys = ["logical_job_name"]
    event_time = col("event_time")
    gap = col("gap")
    median = col("median")
    submit_events = filter_recorded_events(job_events, JOB_KEY).filter(
        has_event_type(TaskEventType.SUBMIT) & (event_time > BEFORE_TRACE_START)
    )
    first_submissions = first_per_key(
        submit_events, JOB_KEY, EVENT_ORDER, ["event_time", *group_keys]
    ).filter(all_not_null(*group_keys))
    gaps = (
        annotate(
            first_submissions,
            group_keys,
            ["event_time", *JOB_KEY],
            time_before=Lag("event_time"),
        )
        .filter(all_not_null("time_before"))
        .withColumn("gap", event_time - col("time_before"))
    )
    gap_count = count("*")
    regular_gap_count = count_if(F.abs(gap - median) <= integer_divide(median, 10))
    return (
        with_order_statistics(
            gaps, group_keys, "gap", JOB_KEY, median=percentile_rank(50)
        )
        .groupBy(*group_keys)
        .agg(
            (gap_count + 1).alias("job_count"),
            F.min("time_before").alias("first_time"),
            F.max(event_time).alias("last_time"),
            micros_to_seconds(F.max(median)).alias("median_gap_s"),
            regular_gap_count.alias("regular_gaps"),
            ((F.max(median) > 0) & (5 * regular_gap_count >= 4 * gap_count)).alias(
                "is_periodic"
            ),
        )
        .filter(col("job_count") >= min_jobs)
    )


def query_jobs_and_tasks_per_class(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return distinct job and task counts per scheduling class."""
    trace = Trace(spark, trace_dir)
    return jobs_and_tasks_per_class(trace.job_events(), trace.task_events())


def query_job_summary(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return one summary row per job, combining job events, task events and task usage."""
    trace = Trace(spark, trace_dir)
    return job_summary(trace.job_events(), trace.task_events(), trace.task_usage())


def query_recurring_jobs(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return logical jobs that are submitted repeatedly, flagging the periodic ones."""
    return recurring_jobs(Trace(spark, trace_dir).job_events())
