"""Task placement across machines and job colocation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from tracemill.functions.columns import all_not_null
from tracemill.functions.numbers import micros_to_seconds
from tracemill.operators.intervals import (
    find_overlapping_pairs,
    explode_interval_deltas,
    build_step_function,
)
from tracemill.operators.timeline import Lag, RunningMax
from tracemill.plans.common import duration
from tracemill.plans.tasks.runs import Runs
from tracemill.sources.logs import Trace
from tracemill.vocabulary import JOB_KEY, MACHINE_KEY

_JOB_MACHINE_KEYS = [*JOB_KEY, *MACHINE_KEY]


def job_placement_spread(task_events: DataFrame) -> DataFrame:
    """Summarize each job's task distribution across machines and count its anti-affinity violations.

    A constrained run is a violation if it starts while another task of the job is running on the same machine.
    A task's own runs never overlap, so checking the maximum end time of earlier runs is sufficient.
    """
    runs = Runs(task_events, "machine_id", "constraint_flag")
    placed_runs = runs.by_task.annotate(
        runs.ended.filter(all_not_null("machine_id")), run_before=Lag("start_seq")
    )

    start_time = col("start_time")
    timeline = runs.timeline(_JOB_MACHINE_KEYS, "start_time", "start_seq")
    annotated_runs = timeline.annotate(
        timeline.pin(placed_runs),
        start_before=Lag(start_time),
        reach=RunningMax("end_time", inclusive=False),
    )
    # Runs with equal start times do not count against each other: all use the first one's prior max end time.
    with_prior_max_end = timeline.annotate(
        annotated_runs,
        reach=RunningMax(when(col("start_before") < start_time, col("reach"))),
    )
    machine_stats = with_prior_max_end.groupBy(*_JOB_MACHINE_KEYS).agg(
        count("*").alias("runs"),
        count_if(col("run_before").isNull()).alias("first_runs"),
        countDistinct("task_index").alias("tasks"),
        count_if((col("constraint_flag") == 1) & (col("reach") > start_time)).alias(
            "violations"
        ),
    )
    return machine_stats.groupBy(*JOB_KEY).agg(
        F.sum("runs").alias("run_count"),
        F.sum("first_runs").alias("task_count"),
        count("*").alias("machine_count"),
        min_by("machine_id", struct(-col("tasks"), "machine_id")).alias(
            "top_machine_id"
        ),
        (F.max("tasks") / F.sum("first_runs")).alias("top_machine_share"),
        F.sum("violations").alias("violations"),
    )


def job_colocation_pairs(task_events: DataFrame) -> DataFrame:
    """Find job pairs that ran concurrently on a machine, with their run pair count, machine count and overlap time.

    To avoid joining individual runs, a job's runs on a machine are first reduced to segments of constant
    concurrency. Two overlapping segments represent a number of run pairs equal to the product of their run counts.
    """
    runs = Runs(task_events, "machine_id")
    deltas = (
        runs.ended.filter(all_not_null("machine_id") & (duration() > 0))
        .select(
            *_JOB_MACHINE_KEYS,
            explode_interval_deltas("start_time", "end_time", running=lit(1))
        )
        .withColumn("started", greatest("running", lit(0)))
    )
    timeline = runs.timeline(_JOB_MACHINE_KEYS, "time")
    segments = (
        build_step_function(timeline.colocate(deltas), timeline, ["running"])
        .filter(col("running") > 0)
        .withColumnsRenamed({"time": "start_time", "until": "end_time"})
    )

    earlier, later = col("earlier"), col("later")

    def count_already_running(segment: Column) -> Column:
        """Count the segment's runs that started before the overlap."""
        new_run_count = when(
            segment["start_time"] == later["start_time"], segment["started"]
        ).otherwise(0)
        return segment["running"] - new_run_count

    concurrent_pairs = earlier["running"] * later["running"]
    overlap_s = micros_to_seconds(
        least(earlier["end_time"], later["end_time"]) - later["start_time"]
    )
    job_ids = earlier["job_id"], later["job_id"]
    return (
        find_overlapping_pairs(segments, MACHINE_KEY)
        .groupBy(least(*job_ids).alias("job_a"), greatest(*job_ids).alias("job_b"))
        .agg(
            F.sum(
                concurrent_pairs
                - count_already_running(earlier) * count_already_running(later)
            ).alias("run_pairs"),
            countDistinct("machine_id").alias("machine_count"),
            F.sum(concurrent_pairs * overlap_s).alias("shared_s"),
        )
    )


def query_job_placement_spread(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return each job's task distribution across machines."""
    return job_placement_spread(Trace(spark, trace_dir).task_events())


def query_job_colocation_pairs(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return pairs of colocated jobs and their total overlap time."""
    return job_colocation_pairs(Trace(spark, trace_dir).task_events())
