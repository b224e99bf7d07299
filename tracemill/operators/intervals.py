"""Time interval operators that avoid range joins.

Joining on a key and a time range compares every pair of rows for that key. These operators sort the
interval endpoints instead, so their cost scales with the size of their input and output.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    nullif,
    sequence,
    struct,
    try_subtract,
    try_sum,
    when,
)

from tracemill.functions.columns import named, explode_records
from tracemill.functions.numbers import ceil_period_no, period_no, integer_divide
from tracemill.operators.keyed import max_per_key, union_by_name, sum_per_key
from tracemill.operators.timeline import (
    LastNonNull,
    Lead,
    RunningMax,
    RunningSum,
    WindowFunction,
    Timeline,
    annotate,
)
from tracemill.scratch import ensure_materialized
from tracemill.session import get_shuffle_partitions

# Overlap candidates are joined in blocks of this size, which trades shuffled rows against comparisons.
_PAIRING_BLOCK_SIZE = 16
# Rows that explode into more periods or candidate blocks than these limits are repartitioned first.
_MAX_INLINE_PERIODS = 4096
_MAX_INLINE_BLOCKS = 8
# The smallest positive double is 2 to this power. A bigint can sum 2^31 limbs without overflowing.
_MIN_DOUBLE_EXPONENT = -1074
_LIMB_BITS = 32


def split_at_boundaries(df: DataFrame, length: int, period_col: str) -> DataFrame:
    """Split each interval into one row per period it overlaps, with the period number and ``overlap`` duration.

    Intervals are half-open, [``start_time``, ``end_time``). Empty and inverted intervals are dropped.
    """
    start, end, first, last = map(col, ["start_time", "end_time", "_first", "_last"])
    period_bounds = {
        "_first": period_no(start, length),
        "_last": period_no(end - 1, length),
    }
    df = df.filter(end > start).withColumns(period_bounds)
    is_short = last - first < _MAX_INLINE_PERIODS
    chunks = (
        df.filter(~is_short)
        .withColumn("_first", explode(sequence(first, last, lit(_MAX_INLINE_PERIODS))))
        .withColumn("_last", least(last, first + (_MAX_INLINE_PERIODS - 1)))
        .repartition(get_shuffle_partitions(df.sparkSession), first, start, end)
    )
    period_start = col(period_col) * length
    start_offset = try_subtract(start, period_start)
    end_offset = try_subtract(end, period_start)
    overlap = least(end_offset, lit(length)) - greatest(start_offset, lit(0))
    exploded = (
        df.filter(is_short)
        .union(chunks)
        .withColumn(period_col, explode(sequence(first, last)))
    )
    return exploded.withColumn("overlap", overlap).drop("_first", "_last")


def merge_intervals(
    df: DataFrame, timeline: Timeline, **aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent intervals for each key.

    ``timeline`` must order the rows by ``start_time`` with no ties. Each merged interval has ``covered_from``,
    ``covered_to``, the aggregates over its source intervals, ``overlap_time`` (their total length minus the
    merged length) and ``gap_before`` (the time since the previous merged interval ended).
    """
    start = col("start_time")
    prev_max_end = col("_reach")
    starts_group = prev_max_end.isNull() | (start > prev_max_end)
    annotated = timeline.annotate(
        timeline.pin(df), _reach=RunningMax("end_time", inclusive=False)
    )
    grouped = timeline.annotate(
        annotated, covered_from=LastNonNull(when(starts_group, start))
    )
    return grouped.groupBy(*timeline.keys, "covered_from").agg(
        F.max("end_time").alias("covered_to"),
        *named(aggregates),
        try_sum(
            when(starts_group, 0).otherwise(least("end_time", prev_max_end) - start)
        ).alias("overlap_time"),
        F.max(when(starts_group, start - prev_max_end)).alias("gap_before"),
    )


def explode_interval_deltas(
    start: Column | str, end: Column | str, **amounts: Column
) -> Column:
    """Explode each interval into two deltas by ``time``: the amounts at ``start`` and their negation at ``end``."""
    return explode_records(
        [
            {"time": start, **amounts},
            {"time": end, **{k: -v for k, v in amounts.items()}},
        ]
    )


class Limbs:
    """Fixed-point representation of finite doubles as 32-bit integer limbs, for exact addition and subtraction.

    In a floating-point running sum, one very large value causes precision loss that persists even after it
    is subtracted. Limbs are created only for the magnitudes present in ``column`` of ``source``.
    """

    def __init__(self, source: DataFrame, column: str):
        self._column = column
        magnitude = F.abs(nullif(column, lit(0.0)))
        [top_limbs] = source.agg(
            collect_set(
                floor((log2(magnitude) - _MIN_DOUBLE_EXPONENT + 0.5) / _LIMB_BITS)
            )
        ).first()
        limbs = sorted(
            {limb for top in top_limbs for limb in range(max(0, top - 2), top + 1)}
        )
        self._units = {
            f"_limb_{limb}": math.ldexp(1, _MIN_DOUBLE_EXPONENT + limb * _LIMB_BITS)
            for limb in limbs
        }

    def split(self) -> dict[str, Column]:
        """Return an expression for each limb of the column, keyed by limb name."""
        value = col(self._column)
        return {
            name: (value % (unit * 2**_LIMB_BITS) / unit).cast("long")
            for name, unit in self._units.items()
        }

    def total(self) -> Column:
        """Reconstruct a double from the summed limbs."""
        return sum(
            (coalesce(name, lit(0)) * unit for name, unit in self._units.items()),
            lit(0.0),
        )


def build_step_function(
    deltas: DataFrame,
    timeline: Timeline,
    levels: Sequence[str],
    **window_fns: WindowFunction,
) -> DataFrame:
    """Return one row per key and change ``time``, with the values in effect up to the next change (``until``).

    Deltas with the same keys and timeline position are summed per column. The columns in ``levels`` are
    then accumulated as running sums. They must be integers, so split doubles with ``Limbs`` first.
    """
    net_deltas = sum_per_key(deltas, [*timeline.keys, *timeline.order])
    return timeline.annotate(
        net_deltas,
        until=Lead("time"),
        **{name: RunningSum(name) for name in levels},
        **window_fns,
    )


def sample_levels_at_ticks(
    intervals: DataFrame,
    keys: Sequence[str],
    step: int,
    last_time: Column,
    **amounts: Column,
) -> DataFrame:
    """Sum the active amounts per key at each tick, ``mark_time`` (0, step, 2 * step, ... up to ``last_time``).

    An interval is active over [``start_time``, ``end_time``), and is open-ended if ``end_time`` is null. Its
    ticks are decomposed into a few aligned power-of-two blocks, and only the block totals are exploded into
    ticks. This needs no sorting and no subtraction, so doubles are not affected by cancellation error.
    """

    def ceil_to_tick(time_col: str) -> Column:
        return when(col(time_col) < 0, 0).otherwise(ceil_period_no(time_col, step))

    bounds = {"first": ceil_to_tick("start_time"), "stop": ceil_to_tick("end_time")}
    ranges = sum_per_key(
        intervals.select(*keys, *named(bounds | amounts)), [*keys, *bounds]
    )

    # Add a zero-valued range over all ticks so that every key has a row at every tick.
    tick_count = greatest(period_no(last_time, step) + 1, lit(0))
    clipped = {
        "first": "first",
        "stop": least("stop", "mark_count"),
        **{name: name for name in amounts},
    }
    zero_fill = {
        "first": lit(0),
        "stop": "mark_count",
        **{name: lit(0) for name in amounts},
    }
    ranges = ranges.withColumn("mark_count", tick_count).select(
        *keys, explode_records([clipped, zero_fill])
    )

    blocks = sum_per_key(_split_into_aligned_blocks(ranges), [*keys, "first", "stop"])
    tick_times = sequence(
        col("first") * step, (col("stop") - 1) * step, lit(step).cast("long")
    )
    return sum_per_key(
        blocks.select(explode(tick_times).alias("mark_time"), *keys, *amounts),
        ["mark_time", *keys],
    )


def _split_into_aligned_blocks(ranges: DataFrame) -> DataFrame:
    """Decompose each range [``first``, ``stop``) into the fewest aligned power-of-two blocks.

    For each block size, only the outermost blocks in a range can lack a sibling to merge with into a larger block.
    """
    return (
        ranges.filter("first < stop")
        .withColumn(
            "size",
            expr(
                "explode(transform(sequence(0, int(log2(stop)) + 1), n -> shiftleft(1L, n)))"
            ),
        )
        .withColumns(
            {"low": expr("(first + size - 1) div size"), "high": expr("stop div size")}
        )
        .withColumn(
            "block",
            expr(
                "explode(array(IF(low % 2 = 1, low, NULL), IF(high % 2 = 1, high - 1, NULL)))"
            ),
        )
        .filter("low < high AND block IS NOT NULL")
        .withColumns(
            {"first": expr("block * size"), "stop": expr("(block + 1) * size")}
        )
        .drop("size", "low", "high", "block")
    )


def find_overlapping_pairs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each pair of overlapping intervals within a key once, as the structs ``earlier`` and ``later``.

    Rows must be distinct, with ``end_time`` greater than ``start_time``. With intervals numbered by start
    time, an interval's later matches run from the next one to the last that starts before it ends. They are
    joined by row number, which avoids comparing all intervals that share a key.
    """
    fields = [name for name in df.columns if name not in keys]
    endpoints = explode_records(
        [
            {"_time": "start_time", "_opens": lit(1)},
            {"_time": "end_time", "_opens": lit(0)},
        ]
    )
    start_counts = annotate(
        df.select("*", endpoints),
        keys,
        ["_time", "_opens", *fields],
        _opened=RunningSum("_opens"),
    )
    numbered = ensure_materialized(
        start_counts.groupBy(*keys, *fields).agg(
            F.min("_opened").alias("_number"), F.max("_opened").alias("_last")
        )
    )

    row_num = col("_number")
    last_match = col("_last")
    blocks = sequence(
        integer_divide(row_num + 1, _PAIRING_BLOCK_SIZE),
        integer_divide(last_match, _PAIRING_BLOCK_SIZE),
    )
    # A small row can produce many pairs, so fix the partition count to stop AQE from coalescing by size.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    join_keys = [*keys, "_block"]
    is_high_fanout = last_match - row_num > _MAX_INLINE_BLOCKS * _PAIRING_BLOCK_SIZE
    high_fanout = numbered.filter(is_high_fanout).repartition(
        num_partitions, *keys, row_num
    )
    left = high_fanout.union(
        numbered.filter((last_match > row_num) & ~is_high_fanout)
    ).select(
        *keys,
        explode(blocks).alias("_block"),
        row_num.alias("_own"),
        last_match,
        struct(*fields).alias("earlier"),
    )
    right = numbered.select(
        *keys,
        integer_divide(row_num, _PAIRING_BLOCK_SIZE).alias("_block"),
        row_num,
        struct(*fields).alias("later"),
    )
    pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    pairs = pairs.filter((row_num > col("_own")) & (row_num <= last_match))
    return pairs.select(*keys, "earlier", "later")


def asof_join(
    df: DataFrame,
    time_col: str,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    merge_copies_by: Sequence[str] = (),
) -> DataFrame:
    """Join each row to the latest non-null values from its key's updates strictly before its time.

    ``order_by`` names the updates' time column and a non-null tie-breaker; their other non-key columns are
    values. Rows are deduplicated on keys, time and ``merge_copies_by``, taking the maximum of each other column.
    Both inputs are sampled, so they should be cheap to read.
    """
    update_time, tiebreaker = order_by
    value_cols = [name for name in updates.columns if name not in [*keys, *order_by]]
    combined = union_by_name(
        df,
        updates.filter(col(update_time).isNotNull()).withColumnsRenamed(
            {update_time: time_col, tiebreaker: "_update"}
        ),
    )
    sort_cols = [time_col, "_update", *merge_copies_by]
    timeline = Timeline(combined, keys, sort_cols)
    deduplicated = max_per_key(timeline.colocate(combined), [*keys, *sort_cols])
    forward_filled = timeline.annotate(
        deduplicated, **{name: LastNonNull(name) for name in value_cols}
    )
    return forward_filled.filter(col("_update").isNull()).select(
        *df.columns, *value_cols
    )


def aggregate_lookback_window(
    points: DataFrame, readings: DataFrame, keys: Sequence[str], length: int
) -> DataFrame:
    """Aggregate the readings in [``time`` - ``length``, ``time``] for each distinct point (keys, ``time``).

    Returns ``reading_count`` and the maximum of each measure column. Time is bucketed into blocks of
    ``length``, so each window is a suffix of one block plus a prefix of the next. Two running aggregates
    then cover all points, regardless of how much their windows overlap.
    """
    measures = [name for name in readings.columns if name not in [*keys, "time"]]
    time, side = col("time"), col("_side")
    window_bounds = [
        {"time": time - length, "_side": lit(-1)},
        {"time": time, "_side": lit(1)},
    ]
    combined = union_by_name(
        points.select(*keys, time.alias("_point"), explode_records(window_bounds)),
        readings.withColumn("_side", lit(0)),
    )
    combined = ensure_materialized(
        combined.withColumn("_block", period_no(time, length))
    )

    def build_running_aggregates(prefix: str) -> dict:
        maxima = {f"{prefix}{name}": RunningMax(name) for name in measures}
        return {f"{prefix}count": RunningSum((side == 0).cast("int")), **maxima}

    def get_partial_aggregate(name: str) -> Column:
        return when(side == 1, col(f"_head_{name}")).otherwise(col(f"_tail_{name}"))

    timeline = Timeline(combined, [*keys, "_block"], ["time", "_side"])
    forward_scan = timeline.annotate(
        timeline.pin(combined), **build_running_aggregates("_head_")
    )
    scanned = timeline.backwards().annotate(
        forward_scan, **build_running_aggregates("_tail_")
    )
    return (
        scanned.filter(side != 0)
        .groupBy(*keys, col("_point").alias("time"))
        .agg(
            F.sum(get_partial_aggregate("count")).alias("reading_count"),
            *[F.max(get_partial_aggregate(name)).alias(name) for name in measures],
        )
    )
