"""The document schema shared by all operators, and helpers for materializing and numbering rows.

A document table has ``doc_id`` and ``text`` columns. Both are nullable and neither has to be unique. Operators
select only the columns they need, so extra input columns cannot cause name collisions.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tracemill.scratch import IterationScratch, materialize
from tracemill.session import get_shuffle_partitions

_EARLY_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_BUCKETS = 256
_ROWS_PER_BUCKET = 250_000


def read_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table ``NAME.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key() -> Column:
    """Return a non-null key that distinguishes documents sharing an id. Use it to join results back to the input."""
    return concat_ws(":", doc_id(), xxhash64(text_or_empty())).alias("row_key")


def row_salt(*columns: Column | str) -> Column:
    """Return a salt that, modulo a bucket count, distributes rows evenly even if one row is heavily duplicated.

    The salt is a hash of the columns plus the input partition id. Unlike a row number, it does not
    depend on the order in which a retried task reads its rows.
    """
    return shiftright(xxhash64(*columns), 1) + spark_partition_id()


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the id string, modulo ``num_folds``, equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def stored_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator with large intermediate data to run eagerly and keep only its result on disk."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        scratch = IterationScratch()
        with _early_shuffle_cleanup(df.sparkSession):
            with scratch.next():
                result = operator(df, *args, **kwargs)
            with scratch.next():
                return materialize(result)

    return wrapper


@contextmanager
def _early_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files.

    They are not needed once a table is materialized, but Spark would keep them until garbage collection.
    """
    previous_value = spark.conf.get(_EARLY_SHUFFLE_CLEANUP)
    spark.conf.set(_EARLY_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_EARLY_SHUFFLE_CLEANUP, previous_value)


def group_round_robin(df: DataFrame, id_column: str, *keys: str) -> GroupedData:
    """Group by a column of consecutive integer ids and any extra keys, assigning ids to partitions round-robin.

    Hash partitioning would cause skew, since each partition holds only a few of these large groups.
    """
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), id_column
    ).groupBy(id_column, *keys)


def with_offsets(
    df: DataFrame,
    key: str,
    order_columns: Sequence[str],
    weight: Column,
    row_count: int,
    seed: int = 0,
) -> DataFrame:
    """Add ``offset``, the cumulative weight of the preceding rows within each non-null ``key``, in a seeded order.

    A hash of ``order_columns`` splits each key's rows into buckets of bounded size. Buckets are summed in
    separate tasks and only their totals are combined, so a skewed key may hold any share of the ``row_count`` rows.
    The order does not depend on the input partitioning. ``df`` is read twice.
    """
    num_buckets = max(_MIN_BUCKETS, math.ceil(row_count / _ROWS_PER_BUCKET))
    row_hash = xxhash64(lit(seed), *order_columns)
    bucketed = df.withColumns(
        {"_stripe": pmod(row_hash, lit(num_buckets)), "_weight": weight.cast("long")}
    )

    def sum_preceding_weights(keys: list[str], *ordering: Column | str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*ordering)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_weight").over(window) - col("_weight")

    bucket_totals = bucketed.groupBy(key, "_stripe").agg(
        F.sum("_weight").alias("_weight")
    )
    bucket_offsets = bucket_totals.select(
        key, "_stripe", sum_preceding_weights([key], "_stripe").alias("_base")
    )
    offset = col("_base") + sum_preceding_weights(
        [key, "_stripe"], row_hash, *order_columns
    )
    return bucketed.join(bucket_offsets.hint("merge"), [key, "_stripe"]).select(
        *df.columns, offset.alias("offset")
    )
