"""Jobs that build the five overview reports from raw log shards.

Each job writes its result as a table under ``OUTPUT/result`` and as text under ``OUTPUT/report``, and
returns the table as read back. Malformed fields in a line are discarded and never fail a job.
``min_partitions`` parallelizes parsing when the input has fewer splits, such as a single gzipped shard.

A job can be rerun with the same output path. It resumes an interrupted run, and if the result has
changed it writes a new version (``result-2`` and ``report-2``, and so on) alongside the earlier ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    explode,
    format_string,
    lit,
    printf,
    when,
)

from tracemill.functions.numbers import percent
from tracemill.functions.text import (
    format_percentage,
    format_fixed_point,
    format_duration,
    format_plain_decimal,
)
from tracemill.plans.overview import questions
from tracemill.scratch import materialize, new_scratch_path, ensure_materialized
from tracemill.sources.logs import Trace, scan_raw_log
from tracemill.sources.schemas import (
    JOB_EVENTS,
    MACHINE_EVENTS,
    TASK_EVENTS,
    TASK_USAGE,
)
from tracemill.sources.sinks import (
    finish_writing,
    is_write_complete,
    read_result,
    write_result,
)
from tracemill.storage import path_exists, glob_paths
from tracemill.vocabulary import DISK, MACHINE_KEY, TASK_KEY, TaskEventType

# Format strings for the report lines.
CAPACITY_LINE = "CPU capacity: %s, count: %d"
RUNNING_LINE = "Time running: %s"
DOWN_LINE = "Time down: %s"
LOST_LINE = "Share of machine time spent down: %s %%"
CLASS_LINE = "scheduling class: %d, count: %d"
EVICTION_LINE = "Scheduling Class %s: %s%%"
FINISHED_LINE = "Finished tasks used on average %s of their requested disk (%s)"
EVICTED_LINE = "Evicted tasks used on average %s of their requested disk (%s)"


def cpu_capacity_report(
    spark: SparkSession,
    machine_path: str,
    output_path: str,
    table_format: str = "parquet",
    min_partitions: int | None = None,
) -> DataFrame:
    """Report the number of machines per CPU capacity, in ascending order of capacity."""
    events = scan_raw_log(
        spark, machine_path, MACHINE_EVENTS, min_partitions=min_partitions
    )
    counts = questions.cpu_capacity_distribution(events)
    line = format_string(
        CAPACITY_LINE, format_plain_decimal("capacity_cpu"), "machine_count"
    )
    return _publish_report(
        counts.withColumn("report_line", line),
        output_path,
        table_format,
        asc("capacity_cpu"),
    )


def machine_downtime_report(
    spark: SparkSession,
    machine_path: str,
    output_path: str,
    unit: str = "us",
    table_format: str = "parquet",
    min_partitions: int | None = None,
) -> DataFrame:
    """Report total uptime, total downtime and the downtime percentage. ``unit`` is the log's timestamp unit."""
    text_columns = {
        "running_text": format_duration("time_running", unit),
        "down_text": format_duration("time_down", unit),
    }
    events = scan_raw_log(
        spark,
        machine_path,
        MACHINE_EVENTS,
        ["event_time", *MACHINE_KEY, "event_type"],
        min_partitions,
    )
    totals = questions.machine_downtime(ensure_materialized(events)).withColumns(
        text_columns
    )
    lines = array(
        format_string(RUNNING_LINE, "running_text"),
        format_string(DOWN_LINE, "down_text"),
        format_string(
            LOST_LINE, coalesce(format_plain_decimal("lost_pct"), lit("n/a"))
        ),
    )
    return _publish_report(totals, output_path, table_format, text=explode(lines))


def scheduling_class_report(
    spark: SparkSession,
    job_path: str,
    task_path: str,
    output_path: str,
    table_format: str = "parquet",
    min_partitions: int | None = None,
) -> DataFrame:
    """Report the number of job and task events per scheduling class."""
    counts = questions.scheduling_class_distribution(
        scan_raw_log(spark, job_path, JOB_EVENTS, ["scheduling_class"], min_partitions),
        scan_raw_log(
            spark, task_path, TASK_EVENTS, ["scheduling_class"], min_partitions
        ),
    )
    line = format_string(CLASS_LINE, "scheduling_class", "event_count")
    return _publish_report(
        counts.withColumn("report_line", line),
        output_path,
        table_format,
        asc("scheduling_class"),
    )


def eviction_probability_report(
    spark: SparkSession,
    task_path: str,
    output_path: str,
    table_format: str = "parquet",
    min_partitions: int | None = None,
) -> DataFrame:
    """Report the probability that a run ends in eviction, per scheduling class."""
    columns = ["event_time", *TASK_KEY, "event_type", "scheduling_class"]
    events = scan_raw_log(spark, task_path, TASK_EVENTS, columns, min_partitions)
    rates = questions.eviction_probability(ensure_materialized(events))
    # Compute from the counts: multiplying the probability by 100 could push a rounding tie either way.
    percentage = coalesce(
        percent("evicted", col("evicted") + col("non_evicted")), lit(0.0)
    )
    label = coalesce(col("scheduling_class").cast("string"), lit(""))
    line = format_string(EVICTION_LINE, label, format_fixed_point(percentage, 2))
    return _publish_report(
        rates.withColumn("report_line", line),
        output_path,
        table_format,
        asc("scheduling_class"),
    )


def disk_usage_by_outcome_report(
    spark: SparkSession,
    task_path: str,
    usage_path: str,
    output_path: str,
    table_format: str = "parquet",
    min_partitions: int | None = None,
) -> DataFrame:
    """Report the ratio of used to requested disk, for finished tasks and then for evicted tasks."""
    cohorts = questions.disk_usage_by_outcome(
        scan_raw_log(
            spark,
            task_path,
            TASK_EVENTS,
            [*TASK_KEY, "event_type", DISK.request],
            min_partitions,
        ),
        scan_raw_log(
            spark, usage_path, TASK_USAGE, [*TASK_KEY, DISK.measure], min_partitions
        ),
    )
    formatted = cohorts.withColumn("ratio_text", format_fixed_point("avg_ratio", 4))
    formatted = formatted.withColumn("pct_text", format_percentage("ratio_text"))
    template = when(col("event_type") == TaskEventType.FINISH, FINISHED_LINE).otherwise(
        EVICTED_LINE
    )
    line = printf(template, "ratio_text", "pct_text")
    return _publish_report(
        formatted, output_path, table_format, desc("event_type"), line
    )


def _publish_report(
    result: DataFrame,
    output_path: str,
    table_format: str,
    order: Column | None = None,
    text: Column | str = "report_line",
) -> DataFrame:
    spark, version_suffix = result.sparkSession, ""
    if path_exists(spark, f"{output_path}/result"):
        result = materialize(result)
        version_suffix = _resolve_version_suffix(result, output_path, table_format)
    table = write_result(
        result, f"{output_path}/result{version_suffix}", table_format, resume=True
    )
    # The report is a single human-readable file, with one line per group of the final aggregate.
    ordered = table if order is None else table.coalesce(1).sortWithinPartitions(order)
    finish_writing(
        ordered.select(text), f"{output_path}/report{version_suffix}", "text"
    )
    return table


def _resolve_version_suffix(
    result: DataFrame, output_path: str, table_format: str
) -> str:
    """Return the latest version's suffix if it matches ``result``, otherwise the next version's suffix."""

    def format_doubles(df: DataFrame) -> DataFrame:
        """Format doubles to a fixed precision, since the last digits of their sums vary between runs."""
        return df.select(
            [
                format_string("%.9e", name) if dtype == "double" else name
                for name, dtype in df.dtypes
            ]
        )

    spark = result.sparkSession
    versioned_paths = glob_paths(spark, f"{output_path}/result-[0-9]*")
    latest_version = max(
        (int(path.rpartition("-")[2]) for path in versioned_paths), default=1
    )
    latest_suffix = f"-{latest_version}" if versioned_paths else ""
    if is_write_complete(spark, f"{output_path}/result{latest_suffix}"):
        existing = format_doubles(
            read_result(
                spark,
                f"{output_path}/result{latest_suffix}",
                result.schema,
                table_format,
            )
        )
        if (
            existing.exceptAll(format_doubles(result))
            .union(format_doubles(result).exceptAll(existing))
            .isEmpty()
        ):
            return latest_suffix
    return f"-{latest_version + 1}"


def query_cpu_capacity_report(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Run the CPU capacity report on the delivered machine events."""
    machine_path = Trace(spark, trace_dir).delivery_path(MACHINE_EVENTS)
    return cpu_capacity_report(
        spark, machine_path, new_scratch_path(spark, "cpu_capacity")
    )


def query_machine_downtime_report(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Run the downtime report on the delivered machine events."""
    machine_path = Trace(spark, trace_dir).delivery_path(MACHINE_EVENTS)
    return machine_downtime_report(
        spark, machine_path, new_scratch_path(spark, "machine_downtime")
    )


def query_scheduling_class_report(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Run the scheduling class report on the delivered job and task events."""
    job_path, task_path = map(
        Trace(spark, trace_dir).delivery_path, [JOB_EVENTS, TASK_EVENTS]
    )
    return scheduling_class_report(
        spark, job_path, task_path, new_scratch_path(spark, "scheduling_classes")
    )


def query_eviction_probability_report(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Run the eviction report on the delivered task events."""
    task_path = Trace(spark, trace_dir).delivery_path(TASK_EVENTS)
    return eviction_probability_report(
        spark, task_path, new_scratch_path(spark, "eviction_probability")
    )


def query_disk_usage_by_outcome_report(
    spark: SparkSession, trace_dir: str
) -> DataFrame:
    """Run the disk usage report on the delivered task events and usage records."""
    task_path, usage_path = map(
        Trace(spark, trace_dir).delivery_path, [TASK_EVENTS, TASK_USAGE]
    )
    return disk_usage_by_outcome_report(
        spark, task_path, usage_path, new_scratch_path(spark, "disk_usage")
    )
