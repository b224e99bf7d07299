"""Test that Timeline matches a Python loop over each key's sorted rows, regardless of how keys are split."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sort_array, spark_partition_id

from tests.support.compare import assert_rows_equal
from tests.support.plans import physical_plan
from tests.support.settings import SKEW_THRESHOLD_100_CONF, session_settings
from tests.support.tables import frame
from tracemill.operators.timeline import (
    CollectSet,
    LastNonNull,
    Lead,
    KeyAggregate,
    Lag,
    RowNumber,
    RunningMax,
    RunningSum,
    Timeline,
    TrailingValues,
)

SCHEMA = "key int, time bigint, seq bigint, value bigint"


def make_edge_case_rows() -> list[tuple]:
    """Generate rows with two hot keys (one null), tied and null timestamps, and long runs of null values."""
    rng = random.Random(3)
    return [
        (
            rng.choice([None, 1, rng.randrange(2, 40)]),
            rng.choice([None, 5, 5, rng.randrange(-20, 20)]),
            seq,
            rng.randrange(-9, 9) if rng.random() < 0.15 else None,
        )
        for seq in range(200)
    ]


def make_window_steps() -> dict:
    return {
        "previous": Lag("value"),
        "next": Lead("value"),
        "place": RowNumber(),
        "sum": RunningSum("value"),
        "max_before": RunningMax("value", inclusive=False),
        "known": LastNonNull("value"),
        "known_before": LastNonNull("value", inclusive=False),
        "least": KeyAggregate("value", F.min),
        "recent": TrailingValues("seq", 9),
    }


def compute_expected_rows(
    rows: list[tuple], keyed: bool, backwards: bool
) -> list[tuple]:
    def get_group_key(row):
        return repr(row[0]) if keyed else ""

    expected = []
    for _, group in groupby(sorted(rows, key=get_group_key), get_group_key):
        sorted_rows = sorted(
            group,
            key=lambda row: (row[1] is not None, row[1] or 0, row[2]),
            reverse=backwards,
        )
        values = [row[3] for row in sorted_rows]
        for i, row in enumerate(sorted_rows):
            preceding, cumulative, all_values = (
                [v for v in values[:end] if v is not None] for end in (i, i + 1, None)
            )
            expected.append(
                (
                    *row,
                    [None, *values][i],
                    [*values, None][i + 1],
                    i + 1,
                    sum(cumulative) if cumulative else None,
                    max(preceding, default=None),
                    [None, *cumulative][-1],
                    [None, *preceding][-1],
                    min(all_values, default=None),
                    (
                        [prev_row[2] for prev_row in reversed(sorted_rows[:i])]
                        + [None] * 9
                    )[:9],
                )
            )
    return expected


def assert_timeline_matches_reference(spark, keys: list[str], backwards: bool) -> None:
    df = frame(spark, SCHEMA, make_edge_case_rows())
    timeline = Timeline(df, keys, ["time", "seq"])
    result_df = (timeline.backwards() if backwards else timeline).annotate(
        df, **make_window_steps()
    )
    assert_rows_equal(
        result_df, compute_expected_rows(make_edge_case_rows(), bool(keys), backwards)
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_unsplit_keys_match_reference(spark, backwards):
    assert_timeline_matches_reference(spark, ["key"], backwards)


@pytest.mark.parametrize(
    "keys, backwards", [(["key"], False), (["key"], True), ([], False)]
)
def test_split_keys_match_reference(spark, tiny_slices, keys, backwards):
    assert_timeline_matches_reference(spark, keys, backwards)


def test_slice_boundaries_apply_to_derived_rows_with_empty_slices(spark, tiny_slices):
    df = frame(spark, SCHEMA, make_edge_case_rows())
    timeline = Timeline(df, ["key"], ["time", "seq"]).ordered_by("moment", "seq")
    sparse_df = df.filter("value IS NOT NULL").withColumnRenamed("time", "moment")
    expected = compute_expected_rows(
        [row for row in make_edge_case_rows() if row[3] is not None],
        keyed=True,
        backwards=False,
    )
    assert_rows_equal(timeline.annotate(sparse_df, **make_window_steps()), expected)


def test_collect_set_includes_values_from_all_slices(spark, tiny_slices):
    df = frame(spark, SCHEMA, make_edge_case_rows())
    result_df = Timeline(df, ["key"], ["time", "seq"]).annotate(
        df, values=CollectSet("value")
    )
    expected = {
        key: sorted({row[3] for row in make_edge_case_rows() if row[0] == key} - {None})
        for key, *_ in make_edge_case_rows()
    }
    assert_rows_equal(
        result_df.select("key", sort_array("values")).distinct(), expected.items()
    )


def test_plan_stays_small_with_many_shuffle_partitions(spark, tiny_slices):
    df = frame(spark, SCHEMA, make_edge_case_rows())
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "20000",
            "spark.sql.codegen.fallback": "false",
        },
    ):
        numbered_df = Timeline(df, ["key"], ["time", "seq"]).annotate(
            df, place=RowNumber()
        )
        assert len(physical_plan(numbered_df)) < 20_000
        assert_rows_equal(
            numbered_df,
            [
                (*row[:4], row[6])
                for row in compute_expected_rows(
                    make_edge_case_rows(), keyed=True, backwards=False
                )
            ],
        )


def test_hot_key_with_identical_timestamps_is_spread_across_partitions(spark):
    row_count, num_partitions = 60_000, 16
    df = spark.range(row_count).selectExpr(
        "if(id % 3 = 0, -1, id div 5) AS key", "0L AS time", "id AS seq"
    )
    settings = {
        **SKEW_THRESHOLD_100_CONF,
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        numbered_df = Timeline(df, ["key"], ["time", "seq"]).annotate(
            df, place=RowNumber()
        )
        partition_stats = (
            numbered_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("place"))
            .collect()
        )
    assert max(row[2] for row in partition_stats) == row_count // 3
    assert max(row[1] for row in partition_stats) < 2 * row_count / num_partitions
