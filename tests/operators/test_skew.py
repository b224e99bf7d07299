"""Test that skew-aware joins match a plain join, regardless of the join strategy."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.compare import assert_rows_equal
from tests.support.plans import physical_plan
from tests.support.settings import SKEW_THRESHOLD_100_CONF, session_settings
from tests.support.tables import frame
from tracemill.operators.keyed import null_safe_join, sum_per_key
from tracemill.operators.skew import (
    preaggregate_hot_keys,
    skew_aware_join,
    repeated_lookup,
    salted_join,
    sample_if_skewed,
)
from tracemill.operators.timeline import Timeline
from tracemill.scratch import materialize
from tracemill.session import BROADCAST_BYTES, BROADCAST_ROWS, TASK_ROWS

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def facts(spark):
    return frame(
        spark,
        "key int, id int",
        [([1, None, 2, id % 20][id % 4], id) for id in range(120)],
    )


@pytest.fixture
def table(spark):
    return frame(
        spark,
        "key int, name string",
        [(1, "hot"), (1, "twice"), (None, "null"), (7, "cold"), (50, "unused")],
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_aware_join_matches_plain_join(tiny_slices, facts, table, how):
    assert_rows_equal(
        skew_aware_join(facts, table, ["key"], how), facts.join(table, ["key"], how)
    )


def test_salted_join_matches_plain_join(tiny_slices, facts, table):
    assert_rows_equal(salted_join(facts, table, ["key"]), facts.join(table, "key"))


def test_null_safe_skew_aware_join_matches_hot_null_key(tiny_slices, facts, table):
    assert_rows_equal(
        skew_aware_join(facts, table, ["key"], null_safe=True),
        null_safe_join(facts, table, ["key"]),
    )


def test_preaggregates_only_hot_keys_including_null(spark, tiny_slices):
    df = frame(
        spark, "key int, value bigint", [(1, 1)] * 5 + [(None, 1)] * 4 + [(2, 1)] * 2
    )
    preaggregated_df = preaggregate_hot_keys(
        df, ["key"], lambda hot_df: sum_per_key(hot_df, ["key"])
    )
    assert_rows_equal(preaggregated_df, [(1, 5), (None, 4), (2, 1), (2, 1)])


def test_repeated_lookup_shuffles_only_lookup_table(spark, tiny_slices, facts, table):
    with session_settings(spark, NO_BROADCAST_OR_AQE_CONF), repeated_lookup(
        facts, ["key"], materialize(table)
    ) as join:
        assert_rows_equal(join(table), facts.join(table, "key"))
        assert physical_plan(join(table)).count("ENSURE_REQUIREMENTS") == 1


def test_repeated_lookup_does_not_reshuffle_facts_for_table_grouped_by_join_key(
    spark, facts, table
):
    settings = {
        "spark.sql.shuffle.partitions": "1000",
        BROADCAST_ROWS.name: "0",
        TASK_ROWS.name: "40",
    }
    grouped_df = table.groupBy("key").count()
    with session_settings(spark, settings), repeated_lookup(
        facts, ["key"], materialize(table)
    ) as join:
        assert_rows_equal(join(grouped_df), facts.join(grouped_df, "key"))
        plan_above_scan, scan, _ = physical_plan(join(grouped_df)).partition(
            "InMemoryTableScan"
        )
    assert (
        scan
        and "SortMergeJoin" in plan_above_scan
        and "Exchange" not in plan_above_scan
    )


def test_highly_compressed_hot_key_is_split_with_default_settings(spark, tmp_path):
    spark.range(2_000_000).selectExpr("1 AS key", "id div 10000 AS time").write.parquet(
        str(tmp_path / "log")
    )
    assert sum(file.stat().st_size for file in (tmp_path / "log").iterdir()) < 2**20
    assert Timeline(spark.read.parquet(str(tmp_path / "log")), ["key"], ["time"]).is_cut


def test_uniform_keys_are_not_detected_as_skewed(spark):
    with session_settings(spark, SKEW_THRESHOLD_100_CONF):
        assert (
            sample_if_skewed(
                spark.range(50_000).selectExpr("id % 5000 AS key"), ["key"]
            )
            is None
        )


@pytest.mark.parametrize("limit", [BROADCAST_BYTES, BROADCAST_ROWS])
def test_table_is_broadcast_only_when_measured_size_is_within_limit(spark, limit):
    df = spark.range(100_000).selectExpr("id AS key")
    with session_settings(spark, {**NO_BROADCAST_OR_AQE_CONF, limit.name: "50000"}):
        assert "BroadcastHashJoin" in physical_plan(
            skew_aware_join(df, df.filter("key < 10"), ["key"], like=df)
        )
        assert "Broadcast" not in physical_plan(
            skew_aware_join(df, df, ["key"], like=df)
        )


def test_skew_aware_join_spreads_hot_key_across_partitions(spark):
    row_count, num_partitions = 60_000, 16
    skewed_df = spark.range(row_count).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    settings = {
        **SKEW_THRESHOLD_100_CONF,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    with session_settings(spark, NO_BROADCAST_OR_AQE_CONF | settings):
        joined_df = skew_aware_join(
            skewed_df, spark.range(row_count).toDF("key"), ["key"], like=skewed_df
        )
        sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == row_count
    assert max(sizes) < 2 * row_count / num_partitions
