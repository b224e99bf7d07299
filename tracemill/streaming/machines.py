"""Streaming machine metrics: capacity, downtime and load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tracemill.functions.columns import explode_records, all_not_null
from tracemill.functions.numbers import period_no, micros_to_seconds, total
from tracemill.operators.keyed import union_by_name, sum_per_key
from tracemill.plans.common import (
    duration,
    fingerprint_usage_periods,
    is_removal,
    filter_recorded_events,
)
from tracemill.plans.machines.availability import build_machine_spans
from tracemill.plans.overview.questions import filter_complete_machine_events
from tracemill.scratch import ensure_materialized
from tracemill.sources.logs import Trace
from tracemill.sources.schemas import MACHINE_EVENTS, TASK_USAGE
from tracemill.sources.tables import AppendTable, KeyedTable, SnapshotTable
from tracemill.streaming.increments import (
    commit_state_changes,
    read_previous_rows,
    compute_running_totals,
    negate_increments,
)
from tracemill.streaming.job import StreamJob
from tracemill.vocabulary import (
    CPU,
    EVENT_ORDER,
    MACHINE_KEY,
    SECOND,
    SLOT,
    SUM_TOLERANCE,
)


class CpuCapacityStream(StreamJob):
    """Maintains machine counts by initial CPU capacity and online machine counts by current capacity.

    A machine's state is its earliest and latest complete events. A late event can replace either one.
    """

    logs = [MACHINE_EVENTS]
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        self.machines = self.table(
            KeyedTable,
            "machines",
            keys=MACHINE_KEY,
            schema="machine_id bigint, first_cpu double, online_cpu double",
        )
        self.distribution = self.table(
            SnapshotTable,
            "distribution",
            schema="capacity_cpu double, machine_count bigint, online_count bigint",
        )

    def prepare(self, machine_events: DataFrame) -> DataFrame:
        sort_key = struct(*EVENT_ORDER)
        return (
            filter_complete_machine_events(machine_events)
            .groupBy(*MACHINE_KEY)
            .agg(
                min_by("capacity_cpu", sort_key).alias("first_cpu"),
                max_by(when(~is_removal(), col("capacity_cpu")), sort_key).alias(
                    "online_cpu"
                ),
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_machines = commit_state_changes(self.machines, batch_df, batch_id)
        increments_expr = explode_records(
            [
                {
                    "capacity_cpu": "first_cpu",
                    "machine_count": lit(1),
                    "online_count": lit(0),
                },
                {
                    "capacity_cpu": "online_cpu",
                    "machine_count": lit(0),
                    "online_count": lit(1),
                },
            ]
        )
        counts = updated_machines.select(increments_expr)
        group_keys = ["capacity_cpu"]
        if batch_id > 0:
            previous_counts = read_previous_rows(
                self.machines, batch_id, updated_machines, MACHINE_KEY
            ).select(increments_expr)
            counts = union_by_name(
                counts,
                negate_increments(previous_counts, group_keys),
                self.distribution.read(before=batch_id),
            )
        counts = sum_per_key(counts.filter(all_not_null(*group_keys)), group_keys)
        self.distribution.commit(
            counts.filter("machine_count > 0 OR online_count > 0"), batch_id
        )

    def result(self) -> DataFrame:
        return self.distribution.read()


def compute_uptime_and_downtime(machine_events: DataFrame) -> DataFrame:
    """Compute each machine's uptime and downtime between the given events, plus its latest event time and state."""
    return (
        build_machine_spans(machine_events)
        .groupBy(*MACHINE_KEY)
        .agg(
            total(duration(), ~is_removal()).alias("time_running"),
            total(duration(), is_removal()).alias("time_down"),
            F.max("start_time").alias("last_time"),
            bool_or(col("end_time").isNull() & ~is_removal()).alias("is_up"),
        )
    )


class MachineDowntimeStream(StreamJob):
    """Maintains each machine's state, uptime and downtime.

    A late event splits an interval that was already counted, so the intervals from that point on are
    retracted and recomputed with the new events included.
    """

    logs = [MACHINE_EVENTS]

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        self.history = self.event_history(MACHINE_KEY)
        schema = "machine_id bigint, time_running bigint, time_down bigint, last_time bigint, is_up boolean"
        self.machines = self.table(
            KeyedTable, "machines", keys=MACHINE_KEY, schema=schema
        )

    def prepare(self, machine_events: DataFrame) -> DataFrame:
        return filter_recorded_events(machine_events, MACHINE_KEY).select(
            *MACHINE_KEY, *EVENT_ORDER, "event_type"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events, prior_events = self.history.add(batch_df, batch_id)
        updates = (
            compute_uptime_and_downtime(new_events)
            if prior_events is None
            else self._corrected(new_events, prior_events, batch_id)
        )
        self.machines.commit(updates, batch_id)

    def result(self) -> DataFrame:
        return self.machines.read()

    def _corrected(
        self, new_events: DataFrame, prior_events: DataFrame, batch_id: int
    ) -> DataFrame:
        duration_cols = ["time_running", "time_down"]
        combined = union_by_name(
            read_previous_rows(self.machines, batch_id, new_events, MACHINE_KEY).select(
                *MACHINE_KEY, *duration_cols
            ),
            negate_increments(
                compute_uptime_and_downtime(prior_events).select(
                    *MACHINE_KEY, *duration_cols
                ),
                MACHINE_KEY,
            ),
            compute_uptime_and_downtime(union_by_name(prior_events, new_events)),
        )
        latest_state_aggs = [F.max(name).alias(name) for name in ["last_time", "is_up"]]
        return combined.groupBy(*MACHINE_KEY).agg(
            *[F.sum(name).alias(name) for name in duration_cols], *latest_state_aggs
        )


class MachineLoadStream(StreamJob):
    """Maintains each machine's CPU load over a 15-minute window sliding every 5 minutes, and flags high loads.

    Usage rows are deduplicated no matter how far apart they arrive. Previously seen rows are stored in
    Parquet, where each batch reads only its own time range; a state store would have to hold them all.
    """

    logs = [TASK_USAGE]
    slots_per_window = 3
    alert_level = 0.8

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        self.capacities: DataFrame | None = None
        self.seen = self.table(AppendTable, "seen", keys=["start_time"])
        schema = (
            "machine_id bigint, window_start bigint, sample_count bigint, cpu_load double, "
            "capacity_cpu double, is_alert boolean"
        )
        self.windows = self.table(
            KeyedTable, "windows", keys=["window_start", *MACHINE_KEY], schema=schema
        )

    def streams(self, trace: Trace, files_per_batch: int | None) -> list[DataFrame]:
        return [*super().streams(trace, files_per_batch), trace.machine_events()]

    def prepare(self, task_usage: DataFrame, machine_events: DataFrame) -> DataFrame:
        """Fingerprint the usage stream and take each machine's maximum capacity from the static ``machine_events``."""
        self.capacities = ensure_materialized(
            machine_events.groupBy(*MACHINE_KEY).agg(
                F.max("capacity_cpu").alias("capacity_cpu")
            )
        )
        return fingerprint_usage_periods(
            task_usage.filter(all_not_null(*MACHINE_KEY, CPU.measure)),
            *MACHINE_KEY,
            CPU.measure,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated = new_rows = self.seen.commit(batch_df.distinct(), batch_id)
        if batch_id > 0:
            duplicates = read_previous_rows(
                self.seen, batch_id, new_rows, new_rows.columns
            )
            deduplicated = new_rows.join(duplicates, new_rows.columns, "anti")

        slot_index = period_no("start_time", SLOT)
        window_starts = array(
            *[(slot_index - offset) * SLOT for offset in range(self.slots_per_window)]
        )
        window_seconds = self.slots_per_window * SLOT / SECOND
        increments = deduplicated.select(
            *MACHINE_KEY,
            explode(window_starts).alias("window_start"),
            lit(1).alias("sample_count"),
            (col(CPU.measure) * micros_to_seconds(duration()) / window_seconds).alias(
                "cpu_load"
            ),
        )
        loads = compute_running_totals(self.windows, batch_id, increments)
        exceeds_threshold = (
            col("cpu_load") - self.alert_level * col("capacity_cpu") > SUM_TOLERANCE
        )
        loads_with_alerts = loads.join(self.capacities, MACHINE_KEY, "left").withColumn(
            "is_alert", exceeds_threshold.eqNullSafe(True)
        )
        self.windows.commit(loads_with_alerts, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()


def query_stream_cpu_capacity(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Stream the machine log and return machine counts by initial and current CPU capacity."""
    return CpuCapacityStream.from_scratch(spark, trace_dir)


def query_stream_machine_downtime(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Stream the machine log and return each machine's uptime and downtime."""
    return MachineDowntimeStream.from_scratch(spark, trace_dir)


def query_stream_machine_load(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Stream the usage log and return sliding-window CPU load and alerts per machine."""
    return MachineLoadStream.from_scratch(spark, trace_dir)
