"""Typed readers for the four logs in any supported storage format."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracemill.sources.layouts import Format, UnknownLayoutError, detect_layout
from tracemill.sources.lines import (
    scan_lines,
    scan_splits,
    stream_parquet,
    with_arrival_order,
    with_line_numbers,
)
from tracemill.sources.parsing import parse_lines
from tracemill.sources.schemas import (
    JOB_EVENTS,
    MACHINE_EVENTS,
    TASK_EVENTS,
    TASK_USAGE,
    LogSchema,
)
from tracemill.sources.tables import open_table
from tracemill.storage import path_exists


class SchemaMismatchError(ValueError):
    """Raised when a stored log has a missing column or an unexpected column type."""


def read_log(
    spark: SparkSession,
    path: str,
    log: LogSchema,
    min_partitions: int | None = None,
    cache: bool = False,
) -> DataFrame:
    """Read a log from Parquet in any layout, a versioned table, or CSV shards.

    ``min_partitions`` repartitions an input with fewer partitions, such as a single gzipped shard, before
    parsing. ``cache`` caches the parsed rows for reuse across analyses in the same session.
    """
    layout = detect_layout(spark, path)
    if layout.format is Format.PARQUET:
        df = _ensure_min_partitions(
            spark.read.schema(log.stored_schema).parquet(path, **layout.reader_options),
            min_partitions,
        )
    elif layout.format is Format.TABLE:
        df = _ensure_min_partitions(
            open_table(spark, path, log.stored_schema).read(), min_partitions
        )
    elif "seq" in log.stored_fields:
        # Parse before numbering and materializing, so later passes benefit from column pruning.
        parsed_df = parse_lines(
            _ensure_min_partitions(scan_splits(spark, path), min_partitions), log
        )
        numbered_df = with_line_numbers(
            parsed_df.withColumn("is_record", col("raw_line") != "").drop("raw_line")
        )
        df = with_arrival_order(numbered_df).filter("is_record")
    else:
        df = scan_raw_log(spark, path, log, min_partitions=min_partitions)
    df = df.selectExpr(*log.stored_fields)
    return df.cache() if cache else df


def scan_raw_log(
    spark: SparkSession,
    path: str,
    log: LogSchema,
    columns: Sequence[str] | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Parse a delivery in a single pass, with a ``seq`` column intended only for ordering.

    Parsing dominates the cost of reading text, so pass only the required ``columns``.
    """
    return parse_records(
        _ensure_min_partitions(
            scan_lines(spark, path).drop("file_name"), min_partitions
        ),
        log,
        columns,
    )


def _ensure_min_partitions(df: DataFrame, min_partitions: int | None) -> DataFrame:
    needs_repartition = min_partitions and df.rdd.getNumPartitions() < min_partitions
    return df.repartition(min_partitions) if needs_repartition else df


def parse_records(
    lines_df: DataFrame, log: LogSchema, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse every non-empty line into a typed record, including malformed lines."""
    return parse_lines(lines_df.filter(col("raw_line") != ""), log, columns).drop(
        "raw_line"
    )


def validate_log_schema(spark: SparkSession, path: str, log: LogSchema) -> None:
    """Raise ``SchemaMismatchError`` for missing or mistyped columns that would silently be read as null."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"{log.name} not found at {path}")
    layout = detect_layout(spark, path)
    if layout.format is Format.PARQUET:
        # Partition directory names carry no type, so partition columns take theirs from the log schema.
        actual_types = dict(spark.read.parquet(path, **layout.reader_options).dtypes)
        actual_types |= {
            name: log.stored_fields.get(name) for name in layout.partition_columns
        }
    elif layout.format is Format.TABLE:
        actual_types = dict(open_table(spark, path).read().dtypes)
    else:
        return
    mismatches = [
        f"{name} should be {sql_type} but is {actual_types.get(name, 'missing')}"
        for name, sql_type in log.stored_fields.items()
        if actual_types.get(name) != sql_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{log.name} at {path}: {'; '.join(mismatches)}")


@dataclass(frozen=True)
class Trace:
    """A trace directory containing ``NAME.parquet`` or a ``NAME`` subdirectory for each log.

    Raw lines awaiting ingestion are stored alongside the logs under names such as ``task_lines``.
    ``min_partitions`` and ``cache`` are passed to ``read_log``.
    """

    spark: SparkSession
    folder: str
    min_partitions: int | None = None
    cache: bool = False

    def path(self, log: LogSchema) -> str:
        return self._find(log.name)

    def delivery_path(self, log: LogSchema) -> str:
        return self._find(log.lines_name)

    def read(self, log: LogSchema) -> DataFrame:
        return read_log(
            self.spark, self.path(log), log, self.min_partitions, self.cache
        )

    def stream(self, log: LogSchema, files_per_batch: int | None = None) -> DataFrame:
        """Stream the log from Parquet files arriving in its directory or from appends to its table."""
        path = self.path(log)
        source_format = detect_layout(self.spark, path).format
        if source_format is Format.SHARDS:
            raise UnknownLayoutError(
                f"{path} holds {source_format.value}, which get their order by being loaded into a table"
            )
        if source_format is Format.TABLE:
            return open_table(self.spark, path, log.stored_schema).stream(
                files_per_batch
            )
        return stream_parquet(
            self.spark, path, log.stored_schema, files_per_batch
        ).selectExpr(*log.stored_fields)

    def machine_events(self) -> DataFrame:
        return self.read(MACHINE_EVENTS)

    def job_events(self) -> DataFrame:
        return self.read(JOB_EVENTS)

    def task_events(self) -> DataFrame:
        return self.read(TASK_EVENTS)

    def task_usage(self) -> DataFrame:
        return self.read(TASK_USAGE)

    def _find(self, name: str) -> str:
        base_path = f"{str(self.folder).rstrip('/')}/{name}"
        return (
            f"{base_path}.parquet"
            if path_exists(self.spark, f"{base_path}.parquet")
            else base_path
        )
