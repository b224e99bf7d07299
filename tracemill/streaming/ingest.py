"""Streaming ingestion of usage shards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tracemill.functions.columns import all_not_null
from tracemill.operators.keyed import union_by_name
from tracemill.scratch import materialize
from tracemill.sources.lines import stream_lines
from tracemill.sources.logs import Trace
from tracemill.sources.parsing import parse_lines
from tracemill.sources.schemas import TASK_USAGE
from tracemill.sources.tables import AppendTable
from tracemill.streaming.job import StreamJob
from tracemill.vocabulary import DISK


class ShardIngest(StreamJob):
    """Appends each new usage shard to a typed table exactly once.

    A line is valid if it has a task key and an end time after its start time. All other lines, including
    empty ones, go to the quarantine table.
    """

    logs = [TASK_USAGE]

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        self.loaded = self.table(
            AppendTable,
            TASK_USAGE.name,
            schema=f"file_name string, {TASK_USAGE.stored_schema}",
        )
        self.rejected = self.table(
            AppendTable, "quarantine", schema="file_name string, raw_line string"
        )

    def streams(self, trace: Trace, files_per_batch: int | None) -> list[DataFrame]:
        return [
            stream_lines(self.spark, trace.delivery_path(TASK_USAGE), files_per_batch)
        ]

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = all_not_null(*TASK_USAGE.required) & (
            col("end_time") > col("start_time")
        )
        invalid_line = when(~is_valid, col("raw_line"))
        parsed = materialize(
            parse_lines(batch_df, TASK_USAGE).withColumn("raw_line", invalid_line)
        )
        self.loaded.commit(parsed.filter("raw_line IS NULL").drop("raw_line"), batch_id)
        self.rejected.commit(
            parsed.filter("raw_line IS NOT NULL").select(*batch_df.columns), batch_id
        )

    def result(self) -> DataFrame:
        """Summarize the loaded and rejected rows per shard."""
        return (
            union_by_name(self.loaded.read(), self.rejected.read())
            .groupBy("file_name")
            .agg(
                count("start_time").alias("loaded_rows"),
                count("raw_line").alias("rejected_rows"),
                F.min("start_time").alias("min_start_time"),
                F.max("end_time").alias("max_end_time"),
                F.sum(DISK.measure).alias("disk_sum"),
            )
        )


def query_stream_shard_ingest(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Stream the usage shards and return a summary of loaded and rejected lines per shard."""
    return ShardIngest.from_scratch(spark, trace_dir)
