"""Ingestion jobs that list and validate delivered shards and load them into typed tables."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    struct,
    substring_index,
    when,
)

from tracemill.operators.keyed import create_literal_df, max_per_key, union_by_name
from tracemill.operators.skew import skew_aware_join, filter_by_matching_keys
from tracemill.operators.timeline import RunningMax, annotate
from tracemill.scratch import materialize_and_measure, new_scratch_path, scratch_scope
from tracemill.sources.lines import (
    is_archive,
    list_shards,
    read_lines,
    scan_lines,
    with_arrival_order,
)
from tracemill.sources.logs import Trace, parse_records
from tracemill.sources.parsing import strict_cast, validate_lines
from tracemill.sources.schemas import (
    JOB_EVENTS,
    LOGS,
    MACHINE_EVENTS,
    TASK_EVENTS,
    TASK_USAGE,
    LogSchema,
    to_ddl,
)
from tracemill.sources.sinks import claim_output, for_each_concurrently, write_result
from tracemill.sources.tables import AppendTable, KeyedTable
from tracemill.vocabulary import AFTER_TRACE_END

logger = logging.getLogger(__name__)

# Lineage columns that link a loaded row to its source line.
PROVENANCE_FIELDS = {"file_name": "string", "line_no": "bigint", "seq": "bigint"}
_LINE_KEY = ["file_name", "line_no"]
_SHARDS_SCHEMA = "file_name string, file_path string, file_size bigint"


class DeliveryConflict(ValueError):
    """Raised when a delivery conflicts with previously loaded data."""


def load_log(
    spark: SparkSession,
    log: LogSchema,
    delivery_path: str,
    table_path: str,
    append_only: bool = False,
) -> DataFrame:
    """Incrementally load a delivery into a typed table and return the table.

    Every non-empty line becomes a row, including duplicate and malformed lines, with ``seq`` ordered by
    shard name and line number. Reruns are idempotent and skip shards whose size is unchanged.
    A shard with the same name as a loaded shard but a different path raises ``DeliveryConflict``.

    New lines that sort after all loaded lines are appended. If they sort earlier, or a loaded shard has
    changed (e.g. its last line was partially written), the table is rewritten. A table used as a streaming
    source must be ``append_only``: late lines are then numbered in arrival order, and a modified line
    raises ``DeliveryConflict``.
    """
    table = AppendTable(spark, table_path, to_ddl({**PROVENANCE_FIELDS, **log.fields}))
    with scratch_scope():
        if is_archive(spark, delivery_path):
            _ingest_lines(table, log, read_lines(spark, delivery_path), append_only)
        else:
            _ingest_shards(table, log, delivery_path, append_only)
    return table.read()


def _ingest_shards(
    table: AppendTable, log: LogSchema, delivery_path: str, append_only: bool
) -> None:
    loaded_shards = KeyedTable(
        table.spark, f"{table.path}/_shards", ["file_name"], _SHARDS_SCHEMA
    )
    loaded_df = loaded_shards.read().toDF("file_name", "known_path", "known_size")
    pending_df, metrics = materialize_and_measure(
        list_shards(table.spark, delivery_path)
        .join(loaded_df, "file_name", "left")
        .filter("NOT (file_path <=> known_path AND file_size <=> known_size)"),
        clash=expr(
            "min(IF(file_path != known_path, concat(file_path, ' and ', known_path), NULL))"
        ),
    )
    if metrics["clash"]:
        raise DeliveryConflict(
            f"{metrics['clash']} have one name; load their folders together, by a glob"
        )
    # Safe to collect: one path per pending shard is no larger than the file listing Spark holds to plan the scan.
    paths = (
        [shard.file_path for shard in pending_df.select("file_path").collect()]
        if loaded_shards.exists()
        else None
    )
    if paths != []:
        revised_df = (
            None
            if append_only
            else pending_df.filter("known_path IS NOT NULL").select("file_name")
        )
        _ingest_lines(
            table,
            log,
            read_lines(table.spark, delivery_path, paths),
            append_only,
            revised_df,
        )
        loaded_shards.commit(pending_df.drop("known_path", "known_size"))


def _ingest_lines(
    table: AppendTable,
    log: LogSchema,
    lines_df: DataFrame,
    append_only: bool,
    revised_df: DataFrame | None = None,
) -> None:
    """Insert lines missing from the table, replacing all stored rows for the shards listed in ``revised_df``."""
    if not table.exists():
        table.commit(
            parse_records(with_arrival_order(lines_df), log).select(*table.schema.names)
        )
        return

    stored_df = table.read()
    record = struct(*log.columns)
    names_df = lines_df.select("file_name", lit(False).alias("revised"))
    names_df = (
        names_df
        if revised_df is None
        else names_df.union(revised_df.withColumn("revised", lit(True)))
    )
    shards_df, bounds = materialize_and_measure(
        max_per_key(names_df, ["file_name"]), first=F.min("file_name")
    )
    matched_df = filter_by_matching_keys(
        stored_df.filter(col("file_name") >= lit(bounds["first"])),
        shards_df,
        ["file_name"],
    )
    incoming_df = parse_records(lines_df, log)
    combined_df = union_by_name(
        matched_df.select(*_LINE_KEY, record.alias("old")),
        incoming_df.select(*_LINE_KEY, record.alias("new")),
    )
    diff_df = skew_aware_join(
        max_per_key(combined_df, _LINE_KEY).filter("NOT old <=> new"),
        shards_df,
        ["file_name"],
        like=lines_df,
    )
    changes_df, metrics = materialize_and_measure(
        diff_df.filter("new IS NOT NULL OR revised"),
        change=F.min(struct(*_LINE_KEY)),
        conflict=F.min(
            when(
                expr("old IS NOT NULL AND NOT revised"),
                concat_ws(", line ", *_LINE_KEY),
            )
        ),
    )
    if metrics["conflict"]:
        raise DeliveryConflict(
            f"{metrics['conflict']} is not what was loaded under that name"
        )
    if metrics["change"] is None:
        return

    last_line, last_seq = stored_df.agg(F.max(struct(*_LINE_KEY)), F.max("seq")).first()
    added_df = changes_df.filter("new IS NOT NULL").select(*_LINE_KEY, "new.*")
    if append_only or last_line is None or metrics["change"] > last_line:
        table.commit(
            with_arrival_order(added_df, after=last_seq or 0).select(
                *table.schema.names
            )
        )
    else:
        logger.warning(
            "%s, line %d changes the loaded part of %s, which is written anew",
            *metrics["change"],
            table.path,
        )
        merged_df = union_by_name(
            stored_df.drop("seq").join(changes_df, _LINE_KEY, "anti"), added_df
        )
        table.rewrite(with_arrival_order(merged_df).select(*table.schema.names))


def get_max_seq(df: DataFrame) -> int:
    """Return the highest ``seq``, or 0 if there is none, as the offset for numbering new rows."""
    return df.agg(F.max("seq")).first()[0] or 0


def quarantine_bad_lines(
    spark: SparkSession, trace_dir: str, output_path: str
) -> DataFrame:
    """Validate the delivered lines of all four logs and return the rejected lines with their reasons.

    Writes three outputs under ``output_path``: rejected lines (``quarantine``), valid lines as a trace that
    any analysis can read (``accepted``), and the number of each per log (``counts``). Rerunning after an
    interruption writes only the missing outputs.
    """
    trace = Trace(spark, trace_dir)
    is_valid = col("reason").isNull()

    def validate(log: LogSchema) -> tuple[DataFrame, tuple]:
        lines_df = with_arrival_order(read_lines(spark, trace.delivery_path(log)))
        validated_df, metrics = materialize_and_measure(
            validate_lines(lines_df, log).withColumn(
                "raw_line", when(~is_valid, col("raw_line"))
            ),
            accepted=count_if(is_valid),
            rejected=count("reason"),
        )
        return validated_df, (log.lines_name, metrics["accepted"], metrics["rejected"])

    validated_dfs, counts = zip(*for_each_concurrently(spark, validate, LOGS))
    claim_output(spark, output_path, trace_dir, counts)

    def write_accepted_lines(log: LogSchema) -> DataFrame:
        """Write a log's valid lines and return its rejected lines."""
        validated_df = validated_dfs[LOGS.index(log)]
        accepted_df = validated_df.filter(is_valid).select(
            *PROVENANCE_FIELDS, *log.columns
        )
        write_result(
            accepted_df, f"{output_path}/accepted/{log.name}.parquet", resume=True
        )
        rejected_df = validated_df.filter(~is_valid).withColumn(
            "source_table", lit(log.lines_name)
        )
        return rejected_df.select(
            "source_table", "file_name", "line_no", "reason", "field_name", "raw_line"
        )

    quarantine_df = union_by_name(
        *for_each_concurrently(spark, write_accepted_lines, LOGS)
    )
    counts = create_literal_df(
        spark,
        counts,
        "source_table string, accepted_lines bigint, rejected_lines bigint",
    )
    write_result(counts, f"{output_path}/counts", resume=True)
    return write_result(quarantine_df, f"{output_path}/quarantine", resume=True)


def describe_shards(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each shard's size and time range, and flag shards that start before an earlier shard ends."""
    line = col("raw_line")
    tagged_dfs = [
        df.select(lit(name).alias("source_table"), "file_name", line)
        for name, df in deliveries.items()
    ]
    valid_time = when(col("time").between(0, AFTER_TRACE_END - 1), col("time"))
    shards_df = (
        union_by_name(*tagged_dfs)
        .withColumn("first_field", substring_index(line, ",", 1))
        .withColumn("time", expr(strict_cast("first_field", "bigint")))
        .groupBy("source_table", "file_name")
        .agg(
            count("*").alias("line_count"),
            count_if(line == "").alias("blank_lines"),
            count_if(line.contains(",,")).alias("gap_lines"),
            F.sum(octet_length(line) + 1).alias("byte_count"),
            F.min(valid_time).alias("min_time"),
            F.max(valid_time).alias("max_time"),
        )
    )
    annotated_df = annotate(
        shards_df,
        ["source_table"],
        ["file_name"],
        reached=RunningMax("max_time", inclusive=False),
    )
    overlaps = (col("min_time") < col("reached")).eqNullSafe(True)
    return annotated_df.withColumn("overlaps_earlier", overlaps).drop("reached")


def shard_manifest(spark: SparkSession, trace_dir: str, output_path: str) -> DataFrame:
    """Write a manifest of the delivered shards for all four logs."""
    trace = Trace(spark, trace_dir)
    deliveries = {
        log.lines_name: scan_lines(spark, trace.delivery_path(log)) for log in LOGS
    }
    return write_result(describe_shards(deliveries), output_path)


def _load_delivery(spark: SparkSession, trace_dir: str, log: LogSchema) -> DataFrame:
    return load_log(
        spark,
        log,
        Trace(spark, trace_dir).delivery_path(log),
        new_scratch_path(spark, log.name),
    )


def query_load_machine_events(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Load the raw machine events into a typed table."""
    return _load_delivery(spark, trace_dir, MACHINE_EVENTS)


def query_load_job_events(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Load the raw job events into a typed table."""
    return _load_delivery(spark, trace_dir, JOB_EVENTS)


def query_load_task_events(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Load the raw task events into a typed table."""
    return _load_delivery(spark, trace_dir, TASK_EVENTS)


def query_load_task_usage(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Load the raw task usage records into a typed table."""
    return _load_delivery(spark, trace_dir, TASK_USAGE)


def query_quarantine_bad_lines(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return every delivered line that fails validation, with its rejection reason."""
    return quarantine_bad_lines(spark, trace_dir, new_scratch_path(spark, "validation"))


def query_shard_manifest(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return the size and time range of every delivered shard."""
    return shard_manifest(spark, trace_dir, new_scratch_path(spark, "manifest"))
