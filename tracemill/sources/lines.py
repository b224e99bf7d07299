"""Read raw log lines while preserving arrival order.

A delivery is a CSV shard, a directory of shards or a glob, optionally compressed. A shard's ``file_name`` is its
path relative to the glob's base directory, so names are unique and sort in delivery order. A delivery
can also be a Parquet archive of raw lines, with the columns ``file_name``, ``line_no`` and ``raw_line``.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    instr,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substr,
    url_decode,
    when,
)

from tracemill.operators.skew import skew_aware_join
from tracemill.operators.timeline import RunningSum, annotate
from tracemill.scratch import materialize
from tracemill.sources.layouts import Format, UnknownLayoutError, detect_layout
from tracemill.sources.schemas import LINES_SCHEMA
from tracemill.storage import is_file, to_uri_path

_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


def is_archive(spark: SparkSession, path: str) -> bool:
    """Return whether the path holds a Parquet archive of lines rather than CSV shards."""
    source_format = detect_layout(spark, path).format
    if source_format is Format.TABLE:
        raise UnknownLayoutError(
            f"{path} holds {source_format.value}, not delivered lines"
        )
    return source_format is Format.PARQUET


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name``, ``raw_line`` and a delivery-order sort key, ``seq``, in a single pass.

    ``seq`` is a struct intended only for ordering; use ``read_lines`` for actual line numbers.
    """
    if is_archive(spark, path):
        lines_df = _read_archive(spark, path)
        position_cols = ["line_no"]
    else:
        lines_df = scan_splits(spark, path)
        position_cols = ["split_start", "row_id"]
    return lines_df.select(
        "file_name", struct("file_name", *position_cols).alias("seq"), "raw_line"
    )


def list_shards(spark: SparkSession, path: str) -> DataFrame:
    """List each shard's ``file_name``, ``file_path`` and ``file_size`` without opening it."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(
        _shard_name(spark, path),
        col("path").alias("file_path"),
        col("length").alias("file_size"),
    )


def scan_splits(
    spark: SparkSession, path: str, shard_paths: Sequence[str] | None = None
) -> DataFrame:
    """Read each ``raw_line`` with its position: ``file_name``, ``split_start`` and a ``row_id`` within the split.

    ``shard_paths`` restricts the scan to a subset of the paths returned by ``list_shards``.
    """
    text_df = spark.read.text(
        path
        if shard_paths is None
        else [_GLOB_CHARACTER.sub(r"\\\g<0>", shard) for shard in shard_paths]
    )
    return text_df.select(
        _shard_name(spark, path),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("row_id"),
        col("value").alias("raw_line"),
    )


def read_lines(
    spark: SparkSession, path: str, shard_paths: Sequence[str] | None = None
) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``raw_line`` for every line, including empty lines."""
    if is_archive(spark, path):
        return _read_archive(spark, path)
    return with_line_numbers(scan_splits(spark, path, shard_paths)).select(
        "file_name", "line_no", "raw_line"
    )


def _read_archive(spark: SparkSession, path: str) -> DataFrame:
    lines_df = spark.read.schema(LINES_SCHEMA).parquet(
        path, **detect_layout(spark, path).reader_options
    )
    return lines_df.select("file_name", "line_no", "raw_line")


def with_line_numbers(splits_df: DataFrame) -> DataFrame:
    """Convert the positions in unfiltered ``scan_splits`` output to a 1-based ``line_no``.

    A large shard is read by many tasks. Lines are counted per split and offset by the counts of the
    preceding splits, so no shard has to be processed by a single task.
    """
    # File splits depend on the available executors, so both passes must read the same materialized scan.
    lines_df = materialize(splits_df)
    split_keys = ["file_name", "split_start"]
    cumulative_count = F.sum("line_count").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("line_count"), F.max("row_id").alias("last_row_id"))
        .select(*split_keys, (cumulative_count - col("last_row_id")).alias("shift"))
    )
    numbered_df = skew_aware_join(
        lines_df, offsets_df, split_keys, like=lines_df
    ).withColumn("line_no", col("row_id") + col("shift"))
    return numbered_df.drop("split_start", "row_id", "shift")


def with_arrival_order(lines_df: DataFrame, after: int = 0) -> DataFrame:
    """Add ``seq``, a bigint greater than ``after`` that increases with (``file_name``, ``line_no``).

    Only the shard list is sorted, which avoids a global sort of the lines.
    """
    shards_df = lines_df.groupBy("file_name").agg(F.max("line_no").alias("length"))
    offsets_df = annotate(
        shards_df, [], ["file_name"], lines_so_far=RunningSum("length")
    ).select("file_name", (col("lines_so_far") - col("length") + after).alias("offset"))
    joined_df = skew_aware_join(lines_df, offsets_df, ["file_name"], like=lines_df)
    return joined_df.withColumn("seq", col("offset") + col("line_no")).drop("offset")


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name`` and ``raw_line`` for every line of the shards arriving under a path."""
    if is_archive(spark, path):
        return stream_parquet(spark, path, LINES_SCHEMA, files_per_batch).drop(
            "line_no"
        )
    text_df = spark.readStream.options(**_batch_limit_options(files_per_batch)).text(
        path
    )
    return text_df.select(_shard_name(spark, path), col("value").alias("raw_line"))


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from the Parquet files arriving under a path."""
    options = detect_layout(spark, path).reader_options | _batch_limit_options(
        files_per_batch
    )
    if is_file(spark, path):
        # The file stream source requires a directory or glob, so wrap a single file name in a glob.
        directory, separator, file_name = path.rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def _batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}


def _shard_name(spark: SparkSession, path: str) -> Column:
    """Return the decoded file name within the delivery. In Spark's URIs, a space is ``%20`` and ``+`` is literal."""
    file_name = col("_metadata.file_name")
    if glob_match := _GLOB_CHARACTER.search(path):
        root = (
            to_uri_path(
                spark, path[: path.rfind("/", 0, glob_match.start()) + 1] or "."
            ).rstrip("/")
            + "/"
        )
        file_name = substr(
            "_metadata.file_path", instr("_metadata.file_path", root) + len(root)
        )
    decoded_name = url_decode(replace(file_name, lit("+"), lit("%2B")))
    return (
        when(file_name.contains("%"), decoded_name)
        .otherwise(file_name)
        .alias("file_name")
    )
