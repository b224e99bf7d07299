"""CPU and memory consumption by user and job, and CPU spike detection per task."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    col,
    countDistinct,
    get,
    lit,
    row_number,
    size,
    try_divide,
)

from tracemill.functions.columns import all_not_null
from tracemill.functions.numbers import period_no, micros_to_seconds, total
from tracemill.operators.keyed import max_per_key, null_safe_join, sum_per_key
from tracemill.operators.timeline import (
    KeyAggregate,
    Timeline,
    TrailingValues,
    annotate,
)
from tracemill.plans.common import (
    deduplicate_usage_periods,
    duration,
    get_first_job_attribute,
)
from tracemill.scratch import ensure_materialized
from tracemill.sources.logs import Trace
from tracemill.vocabulary import CPU, DAY, JOB_KEY, RAM, TASK_KEY

# Floating-point sums vary in their last digits between runs, so round to this many decimals when ranking jobs.
RANKING_DECIMALS = 7


def _get_daily_samples(task_usage: DataFrame, *measures: str) -> DataFrame:
    """Return deduplicated CPU samples, each assigned entirely to the day on which it starts."""
    valid_usage = task_usage.filter(all_not_null(*TASK_KEY, CPU.measure))
    samples = deduplicate_usage_periods(valid_usage, *TASK_KEY, CPU.measure, *measures)
    return samples.withColumns(
        {
            "day_no": period_no("start_time", DAY),
            "period_s": micros_to_seconds(duration()),
        }
    )


def user_daily_accounting(task_usage: DataFrame, job_events: DataFrame) -> DataFrame:
    """Compute CPU and memory seconds per user and day, with each user's daily CPU share and running CPU total.

    Usage is pre-aggregated per job and day before joining to job owners, so large jobs do not skew the join.
    """
    daily_job_usage = (
        _get_daily_samples(task_usage, RAM.measure)
        .groupBy("job_id", "day_no")
        .agg(
            lit(1).alias("job_count"),
            countDistinct("task_index").alias("task_count"),
            total(col(CPU.measure) * col("period_s")).alias("cpu_s"),
            total(col(RAM.measure) * col("period_s")).alias("memory_s"),
        )
    )
    with_user = daily_job_usage.join(
        get_first_job_attribute(job_events, "user_name"), JOB_KEY, "left"
    ).drop("job_id")
    daily_user_usage = sum_per_key(with_user, ["user_name", "day_no"])
    cumulative_window = Window.partitionBy("user_name").orderBy("day_no")
    return (
        annotate(
            daily_user_usage, ["day_no"], ["user_name"], day_cpu_s=KeyAggregate("cpu_s")
        )
        .withColumn("cpu_share", try_divide("cpu_s", "day_cpu_s"))
        .withColumn("cumulative_cpu_s", F.sum("cpu_s").over(cumulative_window))
        .drop("day_cpu_s")
    )


def top_jobs_by_cpu(
    task_usage: DataFrame, job_events: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` jobs by CPU consumption per day and scheduling class, with their cumulative share.

    Spark applies the rank limit within each partition before the shuffle, avoiding a full sort of any class.
    """
    group_keys = ["day_no", "scheduling_class"]
    daily_job_usage = ensure_materialized(
        _get_daily_samples(task_usage)
        .groupBy("job_id", "day_no")
        .agg(F.sum(col(CPU.measure) * col("period_s")).alias("cpu_s"))
        .join(get_first_job_attribute(job_events, "scheduling_class"), JOB_KEY, "left")
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.round("cpu_s", RANKING_DECIMALS).desc(), "job_id"
    )
    top_jobs = (
        daily_job_usage.withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .withColumn(
            "leading_cpu_s",
            F.sum("cpu_s").over(Window.partitionBy(*group_keys).orderBy("rank_no")),
        )
    )
    totals = daily_job_usage.groupBy(*group_keys).agg(
        F.sum("cpu_s").alias("group_cpu_s")
    )
    cumulative_share = try_divide("leading_cpu_s", "group_cpu_s").alias(
        "cumulative_share"
    )
    return null_safe_join(top_jobs, totals, group_keys).select(
        *group_keys, "rank_no", "job_id", "cpu_s", cumulative_share
    )


def cpu_usage_spikes(
    task_usage: DataFrame,
    history_length: int = 6,
    min_history: int = 3,
    factor: float = 2.0,
) -> DataFrame:
    """Find samples whose CPU rate exceeds ``factor`` times the maximum over the task's trailing window."""
    sample_keys = [*TASK_KEY, "start_time"]
    samples = task_usage.filter(all_not_null(*sample_keys, CPU.measure)).select(
        *sample_keys, col(CPU.measure).alias("cpu_rate")
    )
    timeline = Timeline(samples, TASK_KEY, ["start_time"])
    deduplicated_samples = max_per_key(timeline.colocate(samples), sample_keys)

    history = array_compact("history")
    history_max = array_max("history")
    has_min_history = get("history", min_history - 1).isNotNull()
    return (
        timeline.annotate(
            deduplicated_samples, history=TrailingValues("cpu_rate", history_length)
        )
        .filter(
            has_min_history
            & (history_max > 0)
            & (col("cpu_rate") > factor * history_max)
        )
        .select(
            *sample_keys,
            "cpu_rate",
            size(history).cast("long").alias("history_count"),
            history_max.alias("history_max"),
            (
                aggregate(history, lit(0.0), lambda acc, x: acc + x) / size(history)
            ).alias("history_mean"),
        )
    )


def query_user_daily_accounting(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return CPU and memory consumption per user and day."""
    trace = Trace(spark, trace_dir)
    return user_daily_accounting(trace.task_usage(), trace.job_events())


def query_top_jobs_by_cpu(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return the top ten jobs by CPU consumption per day and scheduling class."""
    trace = Trace(spark, trace_dir)
    return top_jobs_by_cpu(trace.task_usage(), trace.job_events())


def query_cpu_usage_spikes(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return samples where a task's CPU usage spikes above its recent maximum."""
    return cpu_usage_spikes(Trace(spark, trace_dir).task_usage())
