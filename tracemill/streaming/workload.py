"""Streaming workload metrics: event counts and disk usage ratios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tracemill.functions.columns import named
from tracemill.functions.numbers import period_no, safe_ratio
from tracemill.operators.keyed import create_literal_df, union_by_name, sum_per_key
from tracemill.plans.common import get_dedup_keys, filter_recorded_events
from tracemill.plans.overview.questions import DISK_COHORTS
from tracemill.plans.resources.peaks import unpivot_task_peaks
from tracemill.sources.schemas import JOB_EVENTS, TASK_EVENTS, TASK_USAGE, LogSchema
from tracemill.sources.tables import AppendTable, KeyedTable
from tracemill.streaming.increments import (
    commit_state_changes,
    read_previous_rows,
    compute_running_totals,
    negate_increments,
)
from tracemill.streaming.job import StreamJob
from tracemill.vocabulary import DISK, HOUR, TASK_KEY


class ClassCountStream(StreamJob):
    """Maintains total and distinct counts of job and task events per hour and scheduling class.

    Duplicates within a batch are pre-aggregated before the shuffle. Duplicates across batches are detected
    using a table of previously seen records.
    """

    logs = [JOB_EVENTS, TASK_EVENTS]

    _RECORD = [
        "event_time",
        "id",
        "sub_id",
        "other_columns",
        "is_job",
        "scheduling_class",
    ]

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        self.seen = self.table(AppendTable, "seen", keys=["event_time"])
        schema = (
            "hour_no bigint, scheduling_class int, job_rows bigint, task_rows bigint, "
            "event_count bigint, distinct_events bigint"
        )
        self.counts = self.table(
            KeyedTable, "counts", keys=["hour_no", "scheduling_class"], schema=schema
        )

    def prepare(self, job_events: DataFrame, task_events: DataFrame) -> DataFrame:
        def normalize_events(events: DataFrame, log: LogSchema) -> DataFrame:
            counts = {
                "job_rows": lit(int(log is JOB_EVENTS)),
                "task_rows": lit(int(log is TASK_EVENTS)),
            }
            columns = {
                **get_dedup_keys(log),
                "is_job": lit(log is JOB_EVENTS),
                **counts,
            }
            return filter_recorded_events(events, ["scheduling_class"]).select(
                "scheduling_class", *named(columns)
            )

        return union_by_name(
            normalize_events(job_events, JOB_EVENTS),
            normalize_events(task_events, TASK_EVENTS),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = self.seen.commit(sum_per_key(batch_df, self._RECORD), batch_id)
        increments = new_events.withColumn("distinct_events", lit(1))
        if batch_id > 0:
            duplicates = (
                read_previous_rows(self.seen, batch_id, new_events, self._RECORD)
                .select(*self._RECORD)
                .distinct()
            )
            increments = union_by_name(
                increments, duplicates.withColumn("distinct_events", lit(-1))
            )
        hour_no = period_no("event_time", HOUR).alias("hour_no")
        increments = increments.select(
            hour_no, "scheduling_class", "job_rows", "task_rows", "distinct_events"
        )
        counts = compute_running_totals(self.counts, batch_id, increments)
        self.counts.commit(
            counts.withColumn("event_count", col("job_rows") + col("task_rows")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class DiskRatioStream(StreamJob):
    """Maintains the used-to-requested disk ratio for every finished or evicted task, and the mean per cohort.

    Instead of being joined, the two streams feed one aggregation of three maxima per task, so a task's
    events and usage can arrive in either order.
    """

    logs = [TASK_EVENTS, TASK_USAGE]
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        schema = "job_id bigint, task_index int, event_type int, requested double, used double, ratio double"
        self.tasks = self.table(
            KeyedTable, "tasks", keys=[*TASK_KEY, "event_type"], schema=schema
        )
        schema = "event_type int, task_count bigint, ratio_sum double, avg_ratio double"
        self.cohorts = self.table(
            KeyedTable, "cohorts", keys=["event_type"], schema=schema
        )

    def prepare(self, task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
        return unpivot_task_peaks(task_events, task_usage, [DISK], DISK_COHORTS).drop(
            "resource"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        def to_increments(tasks: DataFrame) -> DataFrame:
            return tasks.select(
                "event_type",
                lit(1).alias("task_count"),
                col("ratio").alias("ratio_sum"),
            )

        updated_tasks = commit_state_changes(self.tasks, batch_df, batch_id)
        if batch_id == 0:
            previous = create_literal_df(
                self.spark,
                [(code, 0, 0.0) for code in DISK_COHORTS],
                to_increments(updated_tasks).schema,
            )
        else:
            previous = to_increments(
                read_previous_rows(self.tasks, batch_id, updated_tasks, self.tasks.keys)
            )
        cohorts = compute_running_totals(
            self.cohorts,
            batch_id,
            union_by_name(
                to_increments(updated_tasks),
                negate_increments(previous, ["event_type"]),
            ),
        )
        self.cohorts.commit(
            cohorts.withColumn("avg_ratio", safe_ratio("ratio_sum", "task_count")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.tasks.read()


def query_stream_class_counts(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Stream the job and task logs and return hourly event counts per scheduling class."""
    return ClassCountStream.from_scratch(spark, trace_dir)


def query_stream_disk_ratio(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Stream the task and usage logs and return the used-to-requested disk ratio per finished or evicted task."""
    return DiskRatioStream.from_scratch(spark, trace_dir)
