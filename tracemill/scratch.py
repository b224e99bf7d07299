"""Intermediate tables materialized to the cluster's shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tracemill.functions.columns import named
from tracemill.storage import TemporaryFolder

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")
_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is in local mode."""
    folder = (
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path, deleted when the enclosing ``scratch_scope`` exits, or else on application exit."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    _scope.get([]).append(folder)
    return f"{folder.path}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch data on exit so it does not accumulate in long-running jobs."""
    folders = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


class IterationScratch:
    """Scratch space for iterative algorithms in which each iteration reads only the previous one's output.

        with scratch.next():
            ranks = materialize(update_ranks(ranks))

    When an iteration completes, the previous iteration's tables are deleted. The final iteration's are kept.
    """

    def __init__(self):
        self._folders: list[TemporaryFolder] = []

    @contextmanager
    def next(self) -> Iterator[None]:
        previous_folders, self._folders = self._folders, []
        token = _scope.set(self._folders)
        try:
            yield
        finally:
            _scope.reset(token)
            _scope.get([]).extend(self._folders)
        for folder in previous_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage and giving it a known size."""
    return materialize_and_measure(df)[0]


def materialize_and_measure(
    df: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with aggregate metrics observed during the write."""
    spark = df.sparkSession
    observation = Observation()
    path = new_scratch_path(spark, "rows")
    df.observe(observation, *named({"_rows": count("*"), **aggregates})).write.parquet(
        path
    )
    materialized_df = spark.read.schema(df.schema).parquet(path)
    metrics = observation.get
    _row_counts[materialized_df] = metrics.pop("_rows")
    return materialized_df, metrics


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless it is already a scratch table."""
    return df if df in _row_counts else materialize(df)


def stored_rows(df: DataFrame) -> int | None:
    """Return the row count of a scratch table, or ``None`` for any other DataFrame."""
    return _row_counts.get(df)


def get_table_size_bytes(df: DataFrame) -> int:
    """Return the total size of a scratch table's files in bytes."""
    return df._jdf.queryExecution().analyzed().stats().sizeInBytes()
