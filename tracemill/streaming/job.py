"""Base class for streaming jobs, managing the query lifecycle and tables that are committed once per batch."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tracemill.jobs.loading import load_log
from tracemill.scratch import new_scratch_path, scratch_scope
from tracemill.sources.layouts import Format, detect_layout
from tracemill.sources.logs import Trace
from tracemill.sources.schemas import LogSchema
from tracemill.sources.tables import AppendTable, BucketedTable, KeyedTable
from tracemill.storage import path_exists
from tracemill.streaming.increments import EventHistory

Table = TypeVar("Table", bound=AppendTable)

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming query whose checkpoint and tables share one output directory.

    Each batch commits table versions under its batch ID and depends only on earlier versions. When Spark
    replays a batch after a restart, only the incomplete writes are rerun, giving exactly-once semantics.
    """

    logs: Sequence[LogSchema]
    output_mode = "append"
    batches_between_compactions = 10
    seconds_between_loads = 10

    def __init__(self, spark: SparkSession, output_path: str):
        self.spark = spark
        self.output_path = output_path
        self._searched: list[AppendTable] = []
        self._loads: dict[LogSchema, Callable[[], DataFrame]] = {}

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the stream whose batches are passed to ``absorb``, given one input stream per entry in ``logs``."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result, which can be read while the query is running."""

    def table(self, table_cls: type[Table], name: str, **options) -> Table:
        """Declare a table for this job. Tables with keys serve lookups in later batches, so they are compacted."""
        table = table_cls(self.spark, f"{self.output_path}/{name}", **options)
        if table.keys:
            self._searched.append(table)
        return table

    def event_history(self, entity_keys: Sequence[str]) -> EventHistory:
        """Declare the history tables used to order late-arriving events."""
        events = self.table(BucketedTable, "events", keys=entity_keys)
        latest = self.table(KeyedTable, "latest", keys=entity_keys)
        return EventHistory(events, latest)

    def streams(self, trace: Trace, files_per_batch: int | None) -> list[DataFrame]:
        """Return the job's input streams for a trace. Text shards are staged under ``inputs`` to number their lines."""
        staged_trace = Trace(self.spark, f"{self.output_path}/inputs")
        for log in self.logs:
            if detect_layout(self.spark, trace.path(log)).format is Format.SHARDS:
                self._loads[log] = partial(
                    load_log,
                    self.spark,
                    log,
                    trace.path(log),
                    staged_trace.path(log),
                    True,
                )
                self._loads[log]()
        return [
            (staged_trace if log in self._loads else trace).stream(log, files_per_batch)
            for log in self.logs
        ]

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. "1 minute") or, if unset, with ``availableNow``."""
        checkpoint = f"{self.output_path}/checkpoint"
        if not path_exists(self.spark, checkpoint) and path_exists(
            self.spark, f"{self.output_path}/*/version=*"
        ):
            # Batch IDs would restart at 0, so new batches would be mistaken for replays and skipped.
            raise FileExistsError(
                f"{self.output_path} holds tables but no checkpoint; choose a new output folder"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
        )
        if self.output_mode != "update" or self.spark.conf.get(
            _STATE_STORE_PROVIDER_KEY, None
        ):
            return writer.start()
        # Use RocksDB: state has a row for every key ever seen, which the default state store would keep on the heap.
        self.spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            self.spark.conf.unset(_STATE_STORE_PROVIDER_KEY)

    def follow(
        self,
        trace_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> DataFrame:
        """Process new files in a trace directory and return the result."""
        query = self.start(
            *self.streams(Trace(self.spark, trace_dir), files_per_batch),
            interval=interval,
        )
        try:
            while not query.awaitTermination(self.seconds_between_loads):
                for load in self._loads.values() if interval else []:
                    load()
        finally:
            query.stop()
        return self.result()

    @classmethod
    def from_scratch(cls, spark: SparkSession, trace_dir: str) -> DataFrame:
        """Stream a whole trace into a new scratch directory and return the final result."""
        return cls(spark, new_scratch_path(spark, "stream")).follow(trace_dir)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.absorb(batch_df, batch_id)
        # Tiered compaction limits write amplification: merge ten batches into one, then ten of those, and so on.
        batches_to_compact = 1
        while (batch_id + 1) % (
            batches_to_compact * self.batches_between_compactions
        ) == 0:
            batches_to_compact *= self.batches_between_compactions
        for table in self._searched if batches_to_compact > 1 else []:
            table.compact(since=batch_id + 1 - batches_to_compact)
