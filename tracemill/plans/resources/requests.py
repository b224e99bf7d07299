"""Compare task resource requests with actual usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from tracemill.functions.columns import all_not_null
from tracemill.functions.numbers import correlation, total
from tracemill.operators.intervals import asof_join
from tracemill.operators.keyed import fill_missing_groups, create_literal_df
from tracemill.operators.ranks import (
    mean_from_ranks,
    mean_rank,
    median_from_ranks,
    percentile_rank,
    compute_value_ranks,
    with_order_statistics,
)
from tracemill.operators.skew import skew_aware_join
from tracemill.plans.common import get_first_job_attribute
from tracemill.plans.resources.peaks import unpivot_task_peaks
from tracemill.scratch import ensure_materialized
from tracemill.sources.logs import Trace
from tracemill.vocabulary import (
    TERMINAL_EVENTS,
    EVENT_ORDER,
    JOB_KEY,
    RAM,
    RESOURCES,
    TASK_KEY,
)

PEAK_RAM = RAM._replace(measure="max_memory_usage")


def task_request_vs_usage(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Return each task's maximum request and peak usage for CPU, memory and disk."""
    task_peaks = unpivot_task_peaks(task_events, task_usage, RESOURCES)
    return task_peaks.withColumn("over_request", col("used") > col("requested"))


def resource_ratio_by_outcome(
    task_events: DataFrame, task_usage: DataFrame
) -> DataFrame:
    """Summarize usage-to-request ratios by resource and terminal event type, filling empty groups with zeros."""
    group_keys = ["resource", "event_type"]
    task_peaks = unpivot_task_peaks(task_events, task_usage, RESOURCES, TERMINAL_EVENTS)
    stats = (
        compute_value_ranks(
            task_peaks,
            group_keys,
            "ratio",
            over=count_if(col("used") > col("requested")),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("occurrences").alias("task_count"),
            F.sum("over").alias("over_count"),
            mean_from_ranks("ratio").alias("avg_ratio"),
            median_from_ranks("ratio").alias("median_ratio"),
        )
    )
    group_rows = [
        (resource.name, event_type)
        for resource in RESOURCES
        for event_type in TERMINAL_EVENTS
    ]
    all_groups = create_literal_df(
        task_events.sparkSession, group_rows, "resource string, event_type int"
    )
    return fill_missing_groups(
        all_groups, stats, ["task_count", "over_count", "avg_ratio", "median_ratio"]
    )


def request_usage_correlation(
    task_events: DataFrame, task_usage: DataFrame
) -> DataFrame:
    """Compute Pearson and Spearman correlations between requests and peak usage for each resource."""
    task_peaks = ensure_materialized(
        unpivot_task_peaks(task_events, task_usage, RESOURCES).drop("ratio")
    )
    ranked = task_peaks
    for column in ["requested", "used"]:
        ranks = compute_value_ranks(task_peaks, ["resource"], column).select(
            "resource", column, mean_rank().alias(f"{column}_rank")
        )
        ranked = skew_aware_join(ranked, ranks, ["resource", column], like=task_peaks)
    stats = ranked.groupBy("resource").agg(
        count("*").alias("task_count"),
        correlation("requested", "used").alias("pearson"),
        correlation("requested_rank", "used_rank").alias("spearman"),
    )
    resource_rows = [(resource.name,) for resource in RESOURCES]
    return fill_missing_groups(
        create_literal_df(task_events.sparkSession, resource_rows, "resource string"),
        stats,
        ["task_count"],
    )


def request_rightsizing(
    job_events: DataFrame,
    task_events: DataFrame,
    task_usage: DataFrame,
    percentile: int = 95,
    min_tasks: int = 20,
) -> DataFrame:
    """Recommend a memory request per logical job from a percentile of task peaks, and report reclaimable memory."""
    tasks = unpivot_task_peaks(task_events, task_usage, [PEAK_RAM]).select(
        *TASK_KEY, "requested", "used"
    )
    tasks = skew_aware_join(
        tasks,
        get_first_job_attribute(job_events, "logical_job_name"),
        JOB_KEY,
        like=task_events,
    )
    with_percentile = with_order_statistics(
        tasks,
        ["logical_job_name"],
        "used",
        TASK_KEY,
        enough=percentile_rank(percentile),
    )
    surplus = col("requested") - col("enough")
    return (
        with_percentile.filter(col("group_size") >= min_tasks)
        .groupBy("logical_job_name")
        .agg(
            count("*").alias("task_count"),
            avg("requested").alias("mean_request"),
            F.max("enough").alias("recommended_ram"),
            count_if(col("used") > col("requested")).alias("under_requested_tasks"),
            total(surplus, surplus > 0).alias("reclaimable_ram"),
        )
    )


def memory_overruns(task_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """Find tasks whose peak memory exceeded the request in effect at the time. Requests can be updated mid-run."""
    valid_usage = task_usage.filter(
        all_not_null(*TASK_KEY, PEAK_RAM.measure)
        & (col("end_time") > col("start_time"))
    )
    samples = valid_usage.select(*TASK_KEY, "start_time", "end_time", PEAK_RAM.measure)
    requests = task_events.filter(all_not_null(*TASK_KEY, RAM.request)).select(
        *TASK_KEY, *EVENT_ORDER, RAM.request
    )

    peak_memory = col(PEAK_RAM.measure)
    requested_memory = col(RAM.request)
    return (
        asof_join(
            samples,
            "end_time",
            requests,
            TASK_KEY,
            EVENT_ORDER,
            merge_copies_by=["start_time"],
        )
        .filter(requested_memory > 0)
        .groupBy(*TASK_KEY)
        .agg(
            count("*").alias("sample_count"),
            count_if(peak_memory > requested_memory).alias("overrun_samples"),
            F.min(when(peak_memory > requested_memory, col("start_time"))).alias(
                "first_overrun_time"
            ),
            F.max(peak_memory / requested_memory).alias("worst_ratio"),
        )
        .filter(col("overrun_samples") > 0)
    )


def query_task_request_vs_usage(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return the maximum request and peak usage per task and resource."""
    trace = Trace(spark, trace_dir)
    return task_request_vs_usage(trace.task_events(), trace.task_usage())


def query_resource_ratio_by_outcome(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return usage-to-request ratios by resource and terminal event type."""
    trace = Trace(spark, trace_dir)
    return resource_ratio_by_outcome(trace.task_events(), trace.task_usage())


def query_request_usage_correlation(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return the correlation between requests and peak usage for each resource."""
    trace = Trace(spark, trace_dir)
    return request_usage_correlation(trace.task_events(), trace.task_usage())


def query_request_rightsizing(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return a recommended memory request for each logical job."""
    trace = Trace(spark, trace_dir)
    return request_rightsizing(
        trace.job_events(), trace.task_events(), trace.task_usage()
    )


def query_memory_overruns(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return tasks that used more memory than they had requested at the time."""
    trace = Trace(spark, trace_dir)
    return memory_overruns(trace.task_usage(), trace.task_events())
