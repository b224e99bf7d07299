"""Run all five overview analyses in a single resumable job."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tracemill.operators.keyed import union_by_name
from tracemill.plans.overview import questions
from tracemill.scratch import new_scratch_path
from tracemill.sources.logs import Trace, validate_log_schema
from tracemill.sources.schemas import (
    JOB_EVENTS,
    LOGS,
    MACHINE_EVENTS,
    TASK_EVENTS,
    TASK_USAGE,
    LogSchema,
)
from tracemill.sources.sinks import for_each_concurrently
from tracemill.sources.tables import SnapshotTable


class Analysis(NamedTuple):
    """An analysis function, its input logs, and the result columns to include in the summary."""

    compute: Callable[..., DataFrame]
    inputs: list[LogSchema]
    group_key: str | None
    figure: str


ANALYSES = {
    "capacity": Analysis(
        questions.cpu_capacity_distribution,
        [MACHINE_EVENTS],
        "capacity_cpu",
        "machine_count",
    ),
    "downtime": Analysis(
        questions.machine_downtime, [MACHINE_EVENTS], None, "lost_pct"
    ),
    "classes": Analysis(
        questions.scheduling_class_distribution,
        [JOB_EVENTS, TASK_EVENTS],
        "scheduling_class",
        "event_count",
    ),
    "eviction": Analysis(
        questions.eviction_probability,
        [TASK_EVENTS],
        "scheduling_class",
        "eviction_probability",
    ),
    "disk": Analysis(
        questions.disk_usage_by_outcome,
        [TASK_EVENTS, TASK_USAGE],
        "event_type",
        "avg_ratio",
    ),
}


def trace_summary(
    spark: SparkSession,
    trace_dir: str,
    output_path: str,
    analyses: Sequence[str] = tuple(ANALYSES),
    min_partitions: int | None = None,
    cache: bool = False,
) -> DataFrame:
    """Run the overview analyses, publish one table for each, and return the union of their key metrics.

    All inputs are validated before any work starts. Analyses with a completed table under ``output_path``
    are skipped, so a restart runs only the remaining ones. For a trace of text shards,
    ``min_partitions`` parallelizes parsing and ``cache`` persists the parsed logs while the job runs.
    """
    names = list(dict.fromkeys(analyses))
    if not names or not set(names) <= set(ANALYSES):
        raise ValueError(f"analyses must be some of {', '.join(ANALYSES)}, not {names}")
    trace = Trace(spark, trace_dir, min_partitions, cache)
    tables = {name: SnapshotTable(spark, f"{output_path}/{name}") for name in names}
    pending = [name for name in names if not tables[name].exists()]
    required_logs = [
        log for log in LOGS if any(log in ANALYSES[name].inputs for name in pending)
    ]
    for_each_concurrently(
        spark,
        lambda log: validate_log_schema(spark, trace.path(log), log),
        required_logs,
    )
    log_dfs = dict(
        zip(required_logs, for_each_concurrently(spark, trace.read, required_logs))
    )

    def publish_analysis(name: str) -> DataFrame:
        analysis = ANALYSES[name]
        if name in pending:
            tables[name].commit(
                analysis.compute(*[log_dfs[log] for log in analysis.inputs])
            )
        group_key = col(analysis.group_key) if analysis.group_key else lit(None)
        return (
            tables[name]
            .read()
            .select(
                lit(name).alias("analysis"),
                group_key.cast("double").alias("group_key"),
                col(analysis.figure).cast("double").alias("figure"),
            )
        )

    try:
        return union_by_name(*for_each_concurrently(spark, publish_analysis, names))
    finally:
        for df in log_dfs.values() if cache else []:
            df.unpersist()


def query_trace_summary(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return the key metrics of all five overview analyses."""
    return trace_summary(spark, trace_dir, new_scratch_path(spark, "summary"))
