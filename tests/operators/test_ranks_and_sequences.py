"""Tests for order statistics, first and last rows per key, and event histories."""

import random
import statistics
from decimal import Decimal

from pyspark.sql.functions import col, count

from tests.support.compare import assert_rows_equal
from tests.support.tables import frame
from tracemill.operators.keyed import first_per_key, last_per_key
from tracemill.operators.ranks import (
    mean_from_ranks,
    median_from_ranks,
    percentile_rank,
    value_at_rank,
    compute_value_ranks,
    with_order_statistics,
)
from tracemill.operators.sequences import (
    event_history,
    build_state_intervals,
    compute_time_in_state,
)

EVENT_SCHEMA = "key int, time bigint, seq bigint, state string"
GROUPS = {
    None: [4.0],
    1: [1.0, 2.0],
    2: [0.0] * 60,
    3: random.Random(2).choices([x / 4 for x in range(90)], k=140),
}


def make_grouped_values_df(spark):
    rows = [(key, value) for key, values in GROUPS.items() for value in values]
    return frame(
        spark,
        "key int, value double, id int",
        [(*row, id) for id, row in enumerate(rows)],
    )


def nearest_rank(values, percentile):
    return sorted(values)[-(-percentile * len(values) // 100) - 1]


def test_percentiles_are_exact_when_groups_are_split(spark, tiny_slices):
    agg_exprs = (
        mean_from_ranks("value"),
        median_from_ranks("value"),
        value_at_rank("value", percentile_rank(90)),
    )
    expected = [
        (k, statistics.mean(v), statistics.median(v), nearest_rank(v, 90))
        for k, v in GROUPS.items()
    ]
    assert_rows_equal(
        compute_value_ranks(make_grouped_values_df(spark), ["key"], "value")
        .groupBy("key")
        .agg(*agg_exprs),
        expected,
    )


def test_group_order_statistics_are_added_to_every_row(spark, tiny_slices):
    result_df = with_order_statistics(
        make_grouped_values_df(spark),
        ["key"],
        "value",
        ["id"],
        high=percentile_rank(95),
    )
    expected = [
        (key, len(values), nearest_rank(values, 95))
        for key, values in GROUPS.items()
        for _ in values
    ]
    assert_rows_equal(result_df.select("key", "group_size", "high"), expected)


def test_first_and_last_per_key_preserve_nulls(spark):
    events = frame(
        spark,
        EVENT_SCHEMA,
        [(1, 5, 1, "middle"), (1, None, 2, "undated"), (1, 5, 3, None)],
    )
    assert_rows_equal(
        first_per_key(events, ["key"], ["time", "seq"], ["state"]), [(1, "undated")]
    )
    assert_rows_equal(
        last_per_key(events, ["key"], ["time", "seq"], ["state"], size=count("*")),
        [(1, None, 3)],
    )


def test_time_in_state_does_not_overflow(spark):
    rows = [
        (key, time, seq, "up")
        for key in range(3)
        for seq, time in enumerate([-(2**63), None, 2**63 - 1])
    ]
    intervals = build_state_intervals(
        frame(spark, EVENT_SCHEMA, rows), ["key"], ["time", "seq"]
    )
    totals = compute_time_in_state(
        intervals, up=col("state") == "up", down=col("state") == "down"
    )
    assert_rows_equal(totals, [(Decimal(3 * (2**64 - 1)), Decimal(0))])


def test_concatenated_pages_match_full_history(spark, tiny_slices):
    events = frame(
        spark,
        EVENT_SCHEMA,
        [(1, None if seq == 7 else -seq // 2, seq, None) for seq in range(25)],
    )
    [unpaginated] = event_history(events, ["key"], ["time", "seq"], ["state"]).collect()
    pages = (
        event_history(events, ["key"], ["time", "seq"], ["state"], page_size=10)
        .orderBy("page_no")
        .collect()
    )
    assert [(page.page_no, page.event_count) for page in pages] == [
        (1, 10),
        (2, 10),
        (3, 5),
    ]
    assert [event for page in pages for event in page.history] == unpaginated.history
