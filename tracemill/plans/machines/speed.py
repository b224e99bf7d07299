"""Slowdown from task colocation and from individual machines, measured in cycles per instruction (CPI)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, log, struct

from tracemill.functions.columns import named, all_not_null
from tracemill.functions.numbers import period_no
from tracemill.operators.effects import fit_ridge_effects
from tracemill.operators.keyed import count_per_key, last_per_key
from tracemill.operators.ranks import (
    mean_from_ranks,
    median_from_ranks,
    compute_value_ranks,
)
from tracemill.operators.skew import skew_aware_join
from tracemill.operators.timeline import KeyAggregate, Lag, Timeline
from tracemill.sources.logs import Trace
from tracemill.vocabulary import JOB_KEY, MACHINE_KEY, SLOT, TASK_KEY

CPI = "cycles_per_instruction"


def colocation_slowdown(task_usage: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Compute CPI statistics by platform and by the number of tasks sharing a machine in a five-minute slot."""
    slot_keys = [*MACHINE_KEY, "slot_no"]
    group_keys = ["platform_id", "tasks_on_machine"]
    usage = task_usage.filter(all_not_null("start_time", *MACHINE_KEY, *TASK_KEY))
    usage = usage.withColumn("slot_no", period_no("start_time", SLOT))
    usage = usage.select(*slot_keys, *TASK_KEY, CPI)
    timeline = Timeline(usage, slot_keys, [*TASK_KEY, CPI])
    samples = timeline.pin(
        count_per_key(timeline.colocate(usage), usage.columns, "copies")
    )
    task_key = struct(*TASK_KEY)
    with_previous_task = timeline.annotate(samples, task_before=Lag(task_key))
    is_new_task = ~task_key.eqNullSafe(col("task_before"))
    with_task_count = timeline.annotate(
        with_previous_task, tasks_on_machine=KeyAggregate(is_new_task.cast("int"))
    ).filter(col(CPI) > 0)

    platform_events = machine_events.filter(all_not_null(*MACHINE_KEY, "platform_id"))
    with_platform = skew_aware_join(
        with_task_count,
        last_per_key(platform_events, MACHINE_KEY, ["seq"], ["platform_id"]),
        MACHINE_KEY,
        "left",
        like=usage,
    )
    metrics = {
        "sample_count": F.sum("occurrences"),
        "mean_cpi": mean_from_ranks(CPI),
        "median_cpi": median_from_ranks(CPI),
    }
    return (
        compute_value_ranks(with_platform, group_keys, CPI, weight="copies")
        .groupBy(*group_keys)
        .agg(*named(metrics))
    )


def slow_machine_effects(task_usage: DataFrame) -> DataFrame:
    """Estimate each machine's slowdown factor, controlling for the jobs it ran.

    Ridge regularization shrinks factors towards 1, so machines with few observations are not misreported as slow.
    """
    job_machine_cpi = (
        task_usage.filter(all_not_null(*JOB_KEY, *MACHINE_KEY) & (col(CPI) > 0))
        .groupBy(*JOB_KEY, *MACHINE_KEY)
        .agg(avg(log(CPI)).alias("log_cpi"))
    )
    effects = fit_ridge_effects(
        job_machine_cpi, factor="machine_id", nuisance="job_id", value="log_cpi"
    )
    return effects.select(
        *MACHINE_KEY,
        col("cell_count").alias("job_count"),
        exp("effect").alias("slowdown")
    )


def query_colocation_slowdown(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return cycles per instruction by the number of tasks sharing a machine."""
    trace = Trace(spark, trace_dir)
    return colocation_slowdown(trace.task_usage(), trace.machine_events())


def query_slow_machine_effects(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return each machine's estimated effect on cycles per instruction."""
    return slow_machine_effects(Trace(spark, trace_dir).task_usage())
