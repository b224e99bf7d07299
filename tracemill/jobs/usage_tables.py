"""Compacted and rollup tables that make the usage log, by far the largest log, cheaper to query."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from tracemill.functions.columns import all_not_null
from tracemill.functions.numbers import period_no
from tracemill.operators.keyed import max_per_key, union_by_name
from tracemill.operators.skew import filter_by_matching_keys
from tracemill.scratch import new_scratch_path
from tracemill.sources.logs import Trace, read_log, scan_raw_log
from tracemill.sources.schemas import TASK_USAGE
from tracemill.sources.sinks import for_each_concurrently
from tracemill.sources.tables import AppendTable, KeyedTable, PartitionedTable
from tracemill.vocabulary import CPU, DAY, DISK, HOUR, MACHINE_KEY, RAM, TASK_KEY

MEASUREMENT_KEY = [*TASK_KEY, *MACHINE_KEY, "start_time"]
ROLLUP_KEY = ["job_id", "hour_no"]
ROLLUP_INPUT_COLUMNS = [*TASK_KEY, "start_time", CPU.measure, DISK.measure]


def compacted_usage_table(
    spark: SparkSession, output_path: str, overwrite_days: Sequence[int] = ()
) -> PartitionedTable:
    """Return the table of deduplicated measurements written by ``compact_task_usage``."""
    schema = f"{TASK_USAGE.stored_schema}, copies bigint, day_no bigint"
    return PartitionedTable(
        spark, f"{output_path}/usage", "day_no", schema, overwrite_days
    )


def rejected_usage_table(
    spark: SparkSession, output_path: str, overwrite_days: Sequence[int] = ()
) -> PartitionedTable:
    """Return the table of invalid rows quarantined by ``compact_task_usage``."""
    schema = f"{TASK_USAGE.stored_schema}, day_no bigint"
    return PartitionedTable(
        spark, f"{output_path}/quarantine", "day_no", schema, overwrite_days
    )


def compact_task_usage(
    spark: SparkSession, usage_path: str, output_path: str, day_no: int | None = None
) -> DataFrame:
    """Deduplicate the usage log by measurement key, write it partitioned by day, and return the table.

    Conflicting duplicates resolve to the maximum of each column. Rows without a task, a machine
    or a positive duration are quarantined. If ``day_no`` is set, only that day is read and overwritten.
    """
    usage = read_log(spark, usage_path, TASK_USAGE)
    if day_no is not None:
        usage = usage.filter(
            col("start_time").between(day_no * DAY, (day_no + 1) * DAY - 1)
        )
    day = period_no("start_time", DAY)
    is_valid = all_not_null(*MEASUREMENT_KEY, "end_time") & (
        col("end_time") > col("start_time")
    )

    max_aggs = [
        F.max(name).alias(name)
        for name in TASK_USAGE.columns
        if name not in MEASUREMENT_KEY
    ]
    measurements = (
        usage.filter(is_valid)
        .groupBy(*MEASUREMENT_KEY)
        .agg(*max_aggs, count("*").alias("copies"))
    )
    overwrite_days = [] if day_no is None else [day_no]
    table = compacted_usage_table(spark, output_path, overwrite_days)
    outputs = {
        table: measurements,
        rejected_usage_table(spark, output_path, overwrite_days): usage.filter(
            ~is_valid
        ),
    }
    for_each_concurrently(
        spark,
        lambda target: target.commit(outputs[target].withColumn("day_no", day)),
        outputs,
    )
    return table.read()


def compute_hourly_rollup(samples: DataFrame) -> DataFrame:
    """Compute the sample count, new (not ``stored``) sample count, mean CPU and peak disk per job and hour.

    Samples are deduplicated by task and start time, so a redelivered row is never counted twice.
    """
    return (
        max_per_key(samples, [*TASK_KEY, "start_time"])
        .groupBy(*ROLLUP_KEY)
        .agg(
            count("*").alias("sample_count"),
            count_if(~col("stored")).alias("new_samples"),
            avg(CPU.measure).alias("mean_cpu"),
            F.max(DISK.measure).alias("peak_disk"),
        )
    )


def refresh_usage_rollup(
    spark: SparkSession, stored_path: str, delivery_path: str, output_path: str
) -> DataFrame:
    """Merge delivered usage records into the hourly rollup at ``OUTPUT/rollup``, and return the rollup.

    The rollup is initialized from the stored usage log. Only the job hours affected by a delivery are
    recomputed, from the stored log and all samples delivered so far, which are kept in ``OUTPUT/delivered``.
    """
    stored = _prepare_rollup_samples(
        read_log(spark, stored_path, TASK_USAGE), stored=True
    )
    rollup = KeyedTable(spark, f"{output_path}/rollup", ROLLUP_KEY)
    if not rollup.exists():
        rollup.commit(compute_hourly_rollup(stored))

    delivered_table = AppendTable(spark, f"{output_path}/delivered")
    delivery = scan_raw_log(spark, delivery_path, TASK_USAGE, ROLLUP_INPUT_COLUMNS)
    incoming_samples = delivered_table.commit(
        _prepare_rollup_samples(delivery, stored=False)
    )
    first_hour, last_hour = incoming_samples.agg(
        F.min("hour_no"), F.max("hour_no")
    ).first()
    if first_hour is not None:
        samples_in_range = union_by_name(stored, delivered_table.read()).filter(
            _hour_range_filter(first_hour, last_hour)
        )
        affected_samples = filter_by_matching_keys(
            samples_in_range, incoming_samples, ROLLUP_KEY
        )
        rollup.commit(compute_hourly_rollup(affected_samples))
    return rollup.read()


def _hour_range_filter(first_hour: int, last_hour: int) -> Column:
    """Build a range filter directly on ``start_time``, so that predicate pushdown can skip files."""
    return col("start_time").between(
        max(first_hour * HOUR, -(2**63)), min((last_hour + 1) * HOUR, 2**63) - 1
    )


def _prepare_rollup_samples(usage: DataFrame, stored: bool) -> DataFrame:
    samples = usage.filter(all_not_null(*TASK_KEY, "start_time")).select(
        *ROLLUP_INPUT_COLUMNS
    )
    return samples.withColumns(
        {"hour_no": period_no("start_time", HOUR), "stored": lit(stored)}
    )


def query_compact_task_usage(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Compact the usage log and return its main columns."""
    table = compact_task_usage(
        spark,
        Trace(spark, trace_dir).path(TASK_USAGE),
        new_scratch_path(spark, "compacted"),
    )
    return table.select(
        *MEASUREMENT_KEY,
        "end_time",
        "day_no",
        "copies",
        CPU.measure,
        RAM.measure,
        DISK.measure,
    )


def query_refresh_usage_rollup(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return hourly usage per job after merging in the delivered usage records."""
    trace = Trace(spark, trace_dir)
    stored_path = trace.path(TASK_USAGE)
    delivery_path = trace.delivery_path(TASK_USAGE)
    return refresh_usage_rollup(
        spark, stored_path, delivery_path, new_scratch_path(spark, "usage_rollup")
    )
