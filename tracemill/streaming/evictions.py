"""Streaming eviction metrics: eviction probability, eviction bursts, and usage before eviction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, countDistinct, explode, lit

from tracemill.functions.columns import named, all_not_null
from tracemill.functions.numbers import period_no, saturating_add
from tracemill.operators.intervals import aggregate_lookback_window, merge_intervals
from tracemill.operators.keyed import max_per_key, union_by_name
from tracemill.operators.skew import skew_aware_join, filter_by_matching_keys
from tracemill.operators.timeline import Timeline
from tracemill.plans.common import has_event_type, filter_recorded_events
from tracemill.plans.overview.questions import (
    count_evictions,
    with_eviction_probability,
)
from tracemill.scratch import materialize, materialize_and_measure, ensure_materialized
from tracemill.sources.schemas import TASK_EVENTS, TASK_USAGE
from tracemill.sources.tables import AppendTable, KeyedTable
from tracemill.streaming.increments import (
    read_previous_rows,
    compute_running_totals,
    negate_increments,
)
from tracemill.streaming.job import StreamJob
from tracemill.vocabulary import (
    CPU,
    DISK,
    EVENT_ORDER,
    MACHINE_KEY,
    MINUTE,
    TASK_KEY,
    TaskEventType,
)


class EvictionProbabilityStream(StreamJob):
    """Maintains the eviction probability per scheduling class.

    A late event can fall between two events already counted as a consecutive pair, so the task's pairs
    from that point on are retracted and recounted with the new events included.
    """

    logs = [TASK_EVENTS]

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        self.history = self.event_history(TASK_KEY)
        schema = "scheduling_class int, evicted bigint, non_evicted bigint, eviction_probability double"
        self.classes = self.table(
            KeyedTable, "classes", keys=["scheduling_class"], schema=schema
        )

    def prepare(self, task_events: DataFrame) -> DataFrame:
        return task_events.select(
            *TASK_KEY, *EVENT_ORDER, "event_type", "scheduling_class"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        group_keys = self.classes.keys
        new_events, prior_events = self.history.add(batch_df, batch_id)
        if prior_events is None:
            increments = count_evictions(new_events, group_keys)
        else:
            updated_counts = count_evictions(
                union_by_name(prior_events, new_events), group_keys
            )
            increments = union_by_name(
                updated_counts,
                negate_increments(
                    count_evictions(prior_events, group_keys), group_keys
                ),
            )
        self.classes.commit(
            with_eviction_probability(
                compute_running_totals(self.classes, batch_id, increments)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.classes.read()


def eviction_bursts(evictions: DataFrame, session_gap: int) -> DataFrame:
    """Sessionize each machine's evictions into bursts of two or more, with gaps shorter than ``session_gap``."""
    intervals = ensure_materialized(
        evictions.distinct()
        .withColumnRenamed("event_time", "start_time")
        .withColumn("end_time", saturating_add("start_time", session_gap - 1))
    )
    bursts = merge_intervals(
        intervals,
        Timeline(intervals, MACHINE_KEY, ["start_time", *TASK_KEY]),
        last_time=F.max("start_time"),
        evictions=count("*"),
        job_count=countDistinct("job_id"),
    )
    first_time = col("covered_from").alias("first_time")
    return bursts.filter(col("evictions") > 1).select(
        *MACHINE_KEY, first_time, "last_time", "evictions", "job_count"
    )


class EvictionBurstStream(StreamJob):
    """Maintains the eviction bursts per machine.

    A late eviction can extend a burst backwards or merge two bursts. Each machine's bursts are recomputed
    from the earliest one its new evictions can affect: changed bursts are upserted and obsolete ones deleted.
    """

    logs = [TASK_EVENTS]
    quiet_time = 5 * MINUTE

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        self.evictions = self.table(AppendTable, "evictions", keys=["event_time"])
        schema = "machine_id bigint, first_time bigint, last_time bigint, evictions bigint, job_count bigint"
        self.bursts = self.table(
            KeyedTable, "bursts", keys=[*MACHINE_KEY, "first_time"], schema=schema
        )

    def prepare(self, task_events: DataFrame) -> DataFrame:
        evictions = filter_recorded_events(
            task_events, [*MACHINE_KEY, *TASK_KEY]
        ).filter(has_event_type(TaskEventType.EVICT))
        return evictions.select(*MACHINE_KEY, *TASK_KEY, "event_time")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        new_evictions = self.evictions.commit(batch_df.distinct(), batch_id)
        changes = (
            eviction_bursts(new_evictions, self.quiet_time)
            if batch_id == 0
            else self._changes(new_evictions, batch_id)
        )
        self.bursts.commit(changes, batch_id)

    def result(self) -> DataFrame:
        return self.bursts.read()

    def _changes(self, new_evictions: DataFrame, batch_id: int) -> DataFrame:
        def filter_since_cutoff(
            df: DataFrame, time_col: str, cutoffs: DataFrame
        ) -> DataFrame:
            """Keep rows at or after their machine's earliest ``start``. The scan skips older files."""
            cutoffs = cutoffs.groupBy(*MACHINE_KEY).agg(F.min("start").alias("start"))
            cutoffs, metrics = materialize_and_measure(cutoffs, earliest=F.min("start"))
            recent = df.filter(col(time_col) >= lit(metrics["earliest"]))
            return (
                skew_aware_join(recent, cutoffs, MACHINE_KEY, like=recent)
                .filter(col(time_col) >= col("start"))
                .drop("start")
            )

        recompute_from = new_evictions.select(
            *MACHINE_KEY, saturating_add("event_time", -self.quiet_time).alias("start")
        )
        affected_bursts = filter_since_cutoff(
            self.bursts.read(before=batch_id), "last_time", recompute_from
        )
        recompute_from = union_by_name(
            recompute_from,
            affected_bursts.select(*MACHINE_KEY, col("first_time").alias("start")),
        )
        evictions = union_by_name(
            new_evictions,
            filter_since_cutoff(
                self.evictions.read(before=batch_id), "event_time", recompute_from
            ),
        )
        return self.bursts.changes_between(
            affected_bursts, eviction_bursts(evictions, self.quiet_time)
        )


class UsageBeforeEvictionStream(StreamJob):
    """Maintains each task's peak usage in the ten minutes before each of its evictions.

    Evictions and usage can arrive in either order and days apart, too late for a watermarked stream-stream
    join. Both are stored by task and ten-minute block. Each batch recomputes only the evictions it can
    affect: those in its own blocks and in the blocks immediately after them.
    """

    logs = [TASK_EVENTS, TASK_USAGE]
    look_back_time = 10 * MINUTE

    _PEAKS = {
        "peak_cpu": CPU.measure,
        "peak_memory": "max_memory_usage",
        "peak_disk": DISK.measure,
    }

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        self.moments = self.table(AppendTable, "moments", keys=["block"])
        schema = (
            "job_id bigint, task_index int, event_time bigint, period_count bigint, "
            "peak_cpu double, peak_memory double, peak_disk double"
        )
        self.evictions = self.table(
            KeyedTable, "evictions", keys=[*TASK_KEY, "event_time"], schema=schema
        )

    def prepare(self, task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
        evictions = filter_recorded_events(task_events, TASK_KEY).filter(
            has_event_type(TaskEventType.EVICT)
        )
        readings = task_usage.filter(all_not_null(*TASK_KEY, "end_time"))
        combined = union_by_name(
            evictions.select(
                *TASK_KEY, *named({"time": "event_time", "is_eviction": lit(True)})
            ),
            readings.select(
                *TASK_KEY,
                *named({"time": "end_time", "is_eviction": lit(False), **self._PEAKS})
            ),
        )
        return combined.withColumn("block", period_no("time", self.look_back_time))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        block_keys = ["block", *TASK_KEY]
        time_keys = [*TASK_KEY, "time"]
        new_rows = self.moments.commit(
            max_per_key(batch_df, [*time_keys, "is_eviction"]), batch_id
        )

        def with_adjacent_block(df: DataFrame, offset: int) -> DataFrame:
            return df.withColumn(
                "block", explode(array("block", col("block") + offset))
            )

        evictions = new_rows.filter("is_eviction")
        readings = new_rows
        if batch_id > 0:
            affected_rows = read_previous_rows(
                self.moments, batch_id, with_adjacent_block(new_rows, 1), block_keys
            )
            evictions = materialize(
                union_by_name(evictions, affected_rows.filter("is_eviction")).distinct()
            )
            readings = union_by_name(
                new_rows,
                read_previous_rows(
                    self.moments,
                    batch_id,
                    with_adjacent_block(evictions, -1),
                    block_keys,
                ),
            )
        readings = filter_by_matching_keys(
            readings.filter("NOT is_eviction"),
            with_adjacent_block(evictions, -1),
            block_keys,
        )
        readings = max_per_key(readings.select(*time_keys, *self._PEAKS), time_keys)
        enriched = aggregate_lookback_window(
            evictions, readings, TASK_KEY, self.look_back_time
        )
        renamed = enriched.withColumnsRenamed(
            {"time": "event_time", "reading_count": "period_count"}
        )
        self.evictions.commit(renamed, batch_id)

    def result(self) -> DataFrame:
        return self.evictions.read()


def query_stream_eviction_probability(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Stream the task log and return the eviction probability per scheduling class."""
    return EvictionProbabilityStream.from_scratch(spark, trace_dir)


def query_stream_eviction_bursts(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Stream the task log and return the eviction bursts per machine."""
    return EvictionBurstStream.from_scratch(spark, trace_dir)


def query_stream_usage_before_eviction(
    spark: SparkSession, trace_dir: str
) -> DataFrame:
    """Stream the task and usage logs and return the task's peak usage before each eviction."""
    return UsageBeforeEvictionStream.from_scratch(spark, trace_dir)
