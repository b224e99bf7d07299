"""Write results without overwriting or deleting existing data."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tracemill.storage import find_first_data_file, path_exists, make_folder, glob_paths

Item = TypeVar("Item")
Result = TypeVar("Result")

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Supported formats and the options needed to round-trip a flat table.
TABLE_FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def write_result(
    df: DataFrame, path: str, table_format: str = "parquet", resume: bool = False
) -> DataFrame:
    """Write a new table and read it back, so downstream steps do not recompute it.

    With ``resume``, the path may already exist from an interrupted run; see ``finish_writing``.
    """
    options = _get_format_options(table_format)
    if resume:
        finish_writing(df, path, table_format, **options)
    else:
        df.write.save(path, format=table_format, **SUCCESS_MARKER_OPTIONS, **options)
    return read_result(df.sparkSession, path, df.schema, table_format)


def read_result(
    spark: SparkSession, path: str, schema: StructType, table_format: str = "parquet"
) -> DataFrame:
    """Read a table written by ``write_result``."""
    return spark.read.load(
        path, format=table_format, schema=schema, **_get_format_options(table_format)
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path has a ``_SUCCESS`` marker."""
    return path_exists(spark, f"{path}/_SUCCESS")


def claim_output(spark: SparkSession, output_path: str, *job_params: object) -> None:
    """Mark an output directory with a hash of ``job_params``, so only a matching run can resume it."""
    marker_path = (
        f"{output_path}/_work-{sha256(repr(job_params).encode()).hexdigest()[:16]}"
    )
    if path_exists(spark, f"{output_path}/_work-*") and not path_exists(
        spark, marker_path
    ):
        raise FileExistsError(
            f"{output_path} holds the output for other inputs or settings; choose a new folder"
        )
    make_folder(spark, marker_path)


def finish_writing(df: DataFrame, path: str, file_format: str, **options: str) -> None:
    """Write ``df`` unless a previous run committed it. Fail if the path has data files but no ``_SUCCESS`` marker."""
    spark = df.sparkSession
    if is_write_complete(spark, path):
        return
    # Use a new attempt ID so this write cannot commit task output left by an interrupted attempt.
    attempt_ids = [
        int(attempt_dir.rpartition("/")[2])
        for attempt_dir in glob_paths(spark, f"{path}/_temporary/[0-9]*")
    ]
    options |= {
        "mapreduce.job.application.attempt.id": str(max(attempt_ids, default=-1) + 1),
        **SUCCESS_MARKER_OPTIONS,
    }
    df.write.save(
        path,
        format=file_format,
        mode="error" if find_first_data_file(spark, path) else "append",
        **options,
    )


def _get_format_options(table_format: str) -> dict[str, str]:
    if table_format not in TABLE_FORMATS:
        raise ValueError(
            f"unknown table format {table_format!r}; choose from {', '.join(TABLE_FORMATS)}"
        )
    return TABLE_FORMATS[table_format]


def for_each_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
