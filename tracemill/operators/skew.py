"""Hot key detection and skew-aware joins.

Hot keys are detected by sampling, much as Spark picks range partition bounds for a sort. The sample
only affects partitioning, never the results.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tracemill.operators.keyed import count_per_key, null_safe_join, union_by_name
from tracemill.scratch import (
    materialize,
    ensure_materialized,
    get_table_size_bytes,
    stored_rows,
)
from tracemill.session import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    MIN_HOT_ROWS,
    TASK_ROWS,
    estimate_num_partitions,
    get_shuffle_partitions,
)

# A key is hot if it has more than a quarter of the rows of an average shuffle partition.
HOT_KEYS_PER_PARTITION = 4
# Slices are hash partitioned, so many small slices balance better than a few large ones.
MIN_SLICES_PER_HOT_KEY = 4
MIN_SAMPLED_ROWS_PER_HOT_KEY = 32
_SAMPLE_SEED = 1


class SkewSample(NamedTuple):
    """Sampled rows and the maximum expected slice count. Keys with more than ``hot_above`` sampled rows are hot."""

    rows: DataFrame
    hot_above: int
    slice_count: int

    @property
    def rows_per_slice(self) -> int:
        return math.ceil(self.hot_above / MIN_SLICES_PER_HOT_KEY)


class KeySizes(NamedTuple):
    """Estimated row counts for the whole DataFrame and for its largest key."""

    total: float
    largest: float


def estimate_key_sizes(rows: DataFrame, keys: Sequence[str]) -> KeySizes:
    """Estimate row counts from a sample, skipping the scan for scratch tables too small to have a hot key."""
    min_hot_rows = MIN_HOT_ROWS.of(rows.sparkSession)
    row_count = stored_rows(rows)
    if row_count is not None and row_count <= min_hot_rows:
        return KeySizes(row_count, row_count)
    fraction = min(
        1.0,
        MIN_SAMPLED_ROWS_PER_HOT_KEY
        / min(min_hot_rows, TASK_ROWS.of(rows.sparkSession)),
    )
    key_counts = count_per_key(rows.sample(fraction, _SAMPLE_SEED), keys, "_count")
    sample_size, max_key_count = key_counts.agg(
        F.sum("_count"), F.max("_count")
    ).first()
    return KeySizes((sample_size or 0) / fraction, (max_key_count or 0) / fraction)


def sample_if_skewed(
    rows: DataFrame,
    keys: Sequence[str],
    sizes: KeySizes | None = None,
    row_limit: float = math.inf,
) -> SkewSample | None:
    """Return a sample for splitting hot keys, or ``None`` if there are none. ``sizes`` is estimated if omitted.

    The hot key threshold is a fixed fraction of a shuffle partition, so the sample size, hot key count and
    slice count are bounded by the partition count regardless of input size. If tasks are sized for
    ``row_limit`` rows, keys above that limit are also hot, and the task count becomes the bound.
    """
    sizes = sizes or estimate_key_sizes(rows, keys)
    num_tasks = math.ceil(sizes.total / row_limit)
    max_hot_keys = max(
        HOT_KEYS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession), num_tasks
    )
    hot_threshold = max(
        MIN_HOT_ROWS.of(rows.sparkSession), int(sizes.total / max_hot_keys)
    )
    if sizes.largest <= hot_threshold:
        return None
    sample_threshold = min(MIN_SAMPLED_ROWS_PER_HOT_KEY, hot_threshold)
    sample_df = rows.sample(sample_threshold / hot_threshold, _SAMPLE_SEED)
    return SkewSample(
        sample_df, sample_threshold, max_hot_keys * MIN_SLICES_PER_HOT_KEY
    )


def preaggregate_hot_keys(
    rows: DataFrame, keys: Sequence[str], aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pre-aggregate the rows of hot keys with ``aggregate_fn`` and pass the other rows through.

    ``rows`` should be cheap to scan. Only the hot key list is broadcast. It is materialized so that the
    semi and anti joins see the same keys and every row goes to exactly one branch.
    """
    sample = sample_if_skewed(rows, keys)
    if sample is None:
        return rows
    hot_keys = count_per_key(sample.rows, keys, "_count").filter(
        col("_count") > sample.hot_above
    )
    hot_keys = broadcast(materialize(hot_keys.select(*keys)))
    return union_by_name(
        null_safe_join(rows, hot_keys, keys, "anti"),
        aggregate_fn(null_safe_join(rows, hot_keys, keys, "semi")),
    )


def can_broadcast(table: DataFrame, num_copies: int = 1) -> bool:
    """Return whether ``num_copies`` of a scratch table fit the broadcast limits, based on its measured size."""
    spark = table.sparkSession
    row_count = stored_rows(table)
    size_bytes = get_table_size_bytes(table)
    return num_copies * row_count < BROADCAST_ROWS.of(
        spark
    ) and num_copies * size_bytes < BROADCAST_BYTES.of(spark)


def skew_aware_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a lookup table with one or a few rows per key.

    The lookup table is broadcast if its measured size allows. Otherwise hot keys are salted across
    tasks and their lookup rows are replicated for each salt. ``how`` is inner, left, semi or anti.
    Hot keys are detected in ``like``, which should be cheap to scan and have the same key distribution
    as ``facts``. If it is omitted, ``facts`` is materialized and sampled instead.
    """

    def join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
        return (
            null_safe_join(left, right, on, how)
            if null_safe
            else left.join(right, list(on), how)
        )

    lookup_df = ensure_materialized(lookup_df)
    if can_broadcast(lookup_df):
        return join(facts, broadcast(lookup_df), keys)
    if like is None:
        like = facts = ensure_materialized(facts)
    salter = _KeySalter(like, keys)
    return join(salter.spread(facts), salter.copy(lookup_df), salter.keys).drop("_salt")


def salted_join(
    facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join like ``skew_aware_join``, but without broadcasting the lookup table.

    Use this when ``lookup_df`` grows in proportion to ``facts``, which should be cheap to scan.
    """
    salter = _KeySalter(facts, keys)
    return (
        salter.spread(facts)
        .join(salter.copy(ensure_materialized(lookup_df)), salter.keys)
        .drop("_salt")
    )


@contextmanager
def repeated_lookup(
    facts: DataFrame, keys: Sequence[str], typical: DataFrame, repeats: int = 1
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins materialized ``facts`` to lookup tables the size of the scratch table ``typical``.

    The join strategy is chosen once. Lookup tables are broadcast only if ``repeats`` of them together fit the
    broadcast limits. Otherwise ``facts`` is salted, repartitioned, sorted and persisted once, and each lookup
    table is shuffled to match. Partitions lost with an executor are recomputed from the materialized files.
    """
    if can_broadcast(typical, repeats):
        yield lambda lookup_df: facts.join(broadcast(lookup_df), list(keys))
        return
    salter = _KeySalter(facts, keys)
    num_partitions = estimate_num_partitions(facts.sparkSession, facts.count())
    partitioned_facts = salter.spread(facts).repartition(num_partitions, *salter.keys)
    partitioned_facts = partitioned_facts.sortWithinPartitions(*salter.keys).persist(
        StorageLevel.DISK_ONLY
    )

    def join(lookup_df: DataFrame) -> DataFrame:
        # Coalesce hides the lookup table's partitioning so Spark does not reshuffle the facts to match it.
        # The merge hint prevents an automatic broadcast join.
        return partitioned_facts.join(
            salter.copy(lookup_df).coalesce(num_partitions).hint("merge"), salter.keys
        ).drop("_salt")

    try:
        partitioned_facts.count()
        yield join
    finally:
        partitioned_facts.unpersist()


class _KeySalter:
    """Salts the fact rows of hot keys and replicates the matching lookup rows for each ``_salt`` value."""

    def __init__(self, facts: DataFrame, keys: Sequence[str]):
        self.keys, self._hot_keys = list(keys), None
        if sample := sample_if_skewed(facts, keys):
            hot_keys = count_per_key(sample.rows, keys, "_count").filter(
                col("_count") > sample.hot_above
            )
            num_salts = ceil(col("_count") / sample.rows_per_slice).alias("_ways")
            self.keys = [*keys, "_salt"]
            self._hot_keys = broadcast(materialize(hot_keys.select(*keys, num_salts)))

    def spread(self, facts: DataFrame) -> DataFrame:
        """Salt each row by a hash of its content, so partitioning is deterministic across task retries."""
        return self._salted(
            facts, lambda num_salts: pmod(xxhash64(*facts.columns), num_salts)
        )

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        return self._salted(
            lookup_df, lambda num_salts: explode(sequence(lit(0), num_salts - 1))
        )

    def _salted(self, rows: DataFrame, salt: Callable[[Column], Column]) -> DataFrame:
        if self._hot_keys is None:
            return rows
        joined_df = null_safe_join(rows, self._hot_keys, self.keys[:-1], "left")
        return joined_df.withColumn("_salt", salt(coalesce("_ways", lit(1)))).drop(
            "_ways"
        )


def filter_by_matching_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter materialized ``rows`` to the keys present in ``other_df``, using a null-safe semi join."""
    return skew_aware_join(
        rows, other_df.select(*keys).distinct(), keys, "semi", like=rows, null_safe=True
    )
