"""Test interval operators against brute-force references, covering ties, adjacent intervals and extreme lengths."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, spark_partition_id

from tests.support.compare import assert_rows_equal
from tests.support.settings import FORCE_SKEW_SPLIT_CONF, session_settings
from tests.support.tables import frame
from tracemill.operators.intervals import (
    Limbs,
    asof_join,
    sample_levels_at_ticks,
    aggregate_lookback_window,
    merge_intervals,
    find_overlapping_pairs,
    explode_interval_deltas,
    split_at_boundaries,
    build_step_function,
)
from tracemill.operators.timeline import Timeline

INTERVAL_SCHEMA = "key int, id int, start_time bigint, end_time bigint"


def random_intervals(count: int) -> list[tuple]:
    rng = random.Random(5)
    starts = [rng.randrange(-20, 60) for _ in range(count)]
    return [
        (rng.randrange(2), id, start, start + rng.choice([1, 2, 5, 70]))
        for id, start in enumerate(starts)
    ]


def test_split_preserves_duration_and_skips_empty_intervals(spark):
    df = frame(
        spark,
        INTERVAL_SCHEMA,
        [(0, 1, -5, 20), (0, 2, 10, 20), (0, 3, 7, 7), (0, 4, 9, 2), (0, 5, 1, None)],
    )
    split_df = split_at_boundaries(df, 10, "period").select("id", "period", "overlap")
    assert_rows_equal(split_df, [(1, -1, 5), (1, 0, 10), (1, 1, 10), (2, 1, 10)])


def test_merge_combines_adjacent_and_nested_intervals(spark):
    intervals = [
        (0, 1, 0, 10),
        (0, 2, 2, 3),
        (0, 3, 5, 6),
        (0, 4, 10, 12),
        (0, 5, 13, 14),
        (1, 6, 1, 2),
    ]
    df = frame(spark, INTERVAL_SCHEMA, intervals)
    merged_df = merge_intervals(
        df, Timeline(df, ["key"], ["start_time", "id"]), parts=F.count("*")
    )
    assert_rows_equal(
        merged_df, [(0, 0, 12, 4, 2, None), (0, 13, 14, 1, 0, 1), (1, 1, 2, 1, 0, None)]
    )


def test_every_overlapping_pair_is_found_once(spark):
    intervals = [*random_intervals(150), (0, 150, 0, 2**63 - 1)]
    expected = [
        (a[1], b[1])
        for a, b in combinations(intervals, 2)
        if a[0] == b[0] and min(a[3], b[3]) > max(a[2], b[2])
    ]
    pairs = find_overlapping_pairs(frame(spark, INTERVAL_SCHEMA, intervals), ["key"])
    assert_rows_equal(
        pairs.select(
            least("earlier.id", "later.id"), greatest("earlier.id", "later.id")
        ),
        expected,
    )


def test_levels_are_sampled_at_every_tick_from_zero(spark):
    intervals = [*random_intervals(40), (2, 40, 35, None), (None, 41, 10, 10)]

    def expected_level(key, tick):
        return sum(
            id
            for k, id, start, end in intervals
            if k == key and start <= tick and (end is None or tick < end)
        )

    expected = [
        (tick, key, expected_level(key, tick))
        for key in [0, 1, 2, None]
        for tick in range(0, 58, 10)
    ]
    assert_rows_equal(
        sample_levels_at_ticks(
            frame(spark, INTERVAL_SCHEMA, intervals),
            ["key"],
            10,
            lit(57),
            level=col("id"),
        ),
        expected,
    )


def test_asof_join_uses_last_non_null_value_strictly_before_timestamp(spark):
    df = frame(spark, "key int, at bigint", [(1, 5), (1, 6), (1, 9), (2, 9)])
    updates = [
        (1, 5, 1, "first"),
        (1, 5, 2, "tie"),
        (1, 8, 3, None),
        (1, None, 4, "undated"),
        (3, 0, 5, "other"),
    ]
    updates = frame(spark, "key int, time bigint, seq bigint, value string", updates)
    joined_df = asof_join(df, "at", updates, ["key"], ["time", "seq"])
    assert_rows_equal(
        joined_df, [(1, 5, None), (1, 6, "tie"), (1, 9, "tie"), (2, 9, None)]
    )


def test_lookback_window_bounds_are_inclusive(spark):
    rng = random.Random(8)
    readings = [
        (0, rng.randrange(-30, 30), rng.choice([None, rng.random()])) for _ in range(25)
    ]
    points = [(key, time) for key in [0, 1] for time in range(-35, 45)]
    expected = []
    for key, time in points:
        values = [
            value for k, ts, value in readings if k == key and time - 10 <= ts <= time
        ]
        expected.append(
            (
                key,
                time,
                len(values),
                max((value for value in values if value is not None), default=None),
            )
        )
    inputs = frame(spark, "key int, time bigint", points), frame(
        spark, "key int, time bigint, value double", readings
    )
    assert_rows_equal(aggregate_lookback_window(*inputs, ["key"], 10), expected)


def count_rows_per_partition(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_long_interval_is_split_across_partitions(spark):
    split_df = split_at_boundaries(
        frame(spark, INTERVAL_SCHEMA, [(0, 1, -5, 2**63 - 1)]), 2**43, "period"
    )
    assert (
        split_df.selectExpr("sum(CAST(overlap AS decimal(20)))").first()[0] == 2**63 + 4
    )
    sizes = count_rows_per_partition(split_df)
    assert max(sizes) < sum(sizes) / 4 and sum(sizes) == 2**20 + 1


def test_overlapping_pairs_of_hot_key_are_spread_across_partitions(spark):
    df = frame(spark, INTERVAL_SCHEMA, [(0, id, id, 10_000) for id in range(3000)])
    sizes = count_rows_per_partition(find_overlapping_pairs(df, ["key"]))
    assert max(sizes) < sum(sizes) / 4 and sum(sizes) == 3000 * 2999 // 2


@pytest.mark.parametrize(
    "settings", [{}, FORCE_SKEW_SPLIT_CONF], ids=["whole", "split"]
)
def test_step_function_does_not_accumulate_rounding_error_across_magnitudes(
    spark, settings
):
    amounts = [0.1, 1.7e308, 0.0, 5e-324, -1e18, 3e-7, 1e9, None, 2.0**14, 0.3]
    intervals = [(0, 2 * i, 2 * i + 3, amount) for i, amount in enumerate(amounts)]
    df = frame(spark, "key int, time bigint, end_time bigint, amount double", intervals)
    with session_settings(spark, settings):
        limbs = Limbs(df, "amount")
        deltas_df = df.select(
            "key", explode_interval_deltas("time", "end_time", **limbs.split())
        )
        steps_df = build_step_function(
            deltas_df, Timeline(df, ["key"], ["time"]), list(limbs.split())
        )
        levels = dict(steps_df.select("time", limbs.total()).collect())
    expected = {
        time: math.fsum(a or 0 for _, start, end, a in intervals if start <= time < end)
        for time in levels
    }
    assert len(levels) == 20 and levels == pytest.approx(expected, rel=1e-15, abs=0)
