"""Approximate aggregations over the large logs. Only fixed-size sketches are shuffled, never raw rows or IDs."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tracemill.functions.columns import named, explode_records, all_not_null
from tracemill.functions.numbers import period_no
from tracemill.plans.common import filter_recorded_events
from tracemill.sources.logs import Trace
from tracemill.vocabulary import DAY, HOUR, RESOURCES, TASK_KEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_usage_quantiles(
    task_usage: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate daily percentiles of CPU, memory and disk usage, with an overall rollup under a null ``day_no``.

    Each estimate is an observed value whose rank error is at most ``rank_error`` times the group size.
    """
    accuracy = math.ceil(2 / rank_error)

    def build_summary_columns(resource) -> dict:
        return {
            "resource": lit(resource.name),
            "value_count": F.count(resource.measure),
            "estimates": percentile_approx(
                resource.measure, list(QUANTILES.values()), accuracy
            ),
        }

    estimates = {name: get("estimates", index) for index, name in enumerate(QUANTILES)}
    return (
        task_usage.filter(all_not_null("start_time"))
        .withColumn("day_no", period_no("start_time", DAY))
        .rollup("day_no")
        .agg(
            array(
                *[
                    struct(*named(build_summary_columns(resource)))
                    for resource in RESOURCES
                ]
            ).alias("summaries")
        )
        .select("day_no", inline("summaries"))
        .filter(col("value_count") > 0)
        .select("resource", "day_no", "value_count", *named(estimates))
    )


def approx_active_counts(task_events: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct counts of tasks, jobs and machines with events per hour, per day and overall.

    Hourly HyperLogLog sketches are built in one pass over the log, then merged for the coarser
    grains. At 14 bits the standard error is below 1%.
    """
    id_columns = {
        "task_estimate": when(all_not_null(*TASK_KEY), xxhash64(*TASK_KEY)),
        "job_estimate": col("job_id"),
        "machine_estimate": col("machine_id"),
    }
    sketches = {
        name: hll_sketch_agg(column, precision_bits)
        for name, column in id_columns.items()
    }
    hourly_sketches = (
        filter_recorded_events(task_events)
        .groupBy(period_no("event_time", HOUR).alias("hour_no"))
        .agg(F.count("*").alias("event_count"), *named(sketches))
    )
    periods = {
        "hour": col("hour_no"),
        "day": period_no("hour_no", DAY // HOUR),
        "all": lit(0).cast("long"),
    }
    grains = [
        {"grain": lit(grain), "period_no": period} for grain, period in periods.items()
    ]
    # An unmerged sketch's estimate depends on update order; a union with itself makes it deterministic.
    merged_sketches = {name: hll_union_agg(name) for name in id_columns}
    estimates = {
        name: hll_sketch_estimate(hll_union(sketch, sketch))
        for name, sketch in merged_sketches.items()
    }
    return (
        hourly_sketches.select("*", explode_records(grains))
        .groupBy("grain", "period_no")
        .agg(F.sum("event_count").alias("event_count"), *named(estimates))
    )


def approx_heavy_jobs(task_usage: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters, jobs with at least ``min_share`` of an hour's usage rows, and estimate their row counts.

    The frequent-items sketch's error is below ``0.1 * min_share`` regardless of row order. A cutoff of
    ``0.9 * min_share`` therefore gives no false negatives and excludes all jobs below ``0.8 * min_share``.
    """
    error = min_share / 10
    cutoff = min_share - error
    top_jobs = _frequent_items(
        "job_id", count=math.ceil(1 / (cutoff - error)), error=error
    )
    return (
        task_usage.filter(all_not_null("start_time", "job_id"))
        .groupBy(period_no("start_time", HOUR).alias("hour_no"))
        .agg(F.count("*").alias("hour_rows"), top_jobs.alias("leaders"))
        .select(
            "hour_no", "hour_rows", inline("leaders").alias("job_id", "estimated_rows")
        )
        .filter(col("estimated_rows") >= cutoff * col("hour_rows"))
        .select("hour_no", "job_id", "hour_rows", "estimated_rows")
    )


def _frequent_items(column: str, count: int, error: float) -> Column:
    # The sketch's error bound is 3.5 / hash map size, and the map has a load factor of 0.75.
    max_items_tracked = math.ceil(0.75 * 3.5 / error)
    return call_function(
        "approx_top_k", col(column), lit(count), lit(max_items_tracked)
    )


def query_approx_usage_quantiles(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return approximate percentiles of CPU, memory and disk usage."""
    return approx_usage_quantiles(Trace(spark, trace_dir).task_usage())


def query_approx_active_counts(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return approximate distinct counts of active tasks, jobs and machines."""
    return approx_active_counts(Trace(spark, trace_dir).task_events())


def query_approx_heavy_jobs(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return the heavy-hitter jobs in the usage log for each hour."""
    return approx_heavy_jobs(Trace(spark, trace_dir).task_usage())
