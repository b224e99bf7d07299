"""Test that per-slot machine loads need one shuffle of the usage log and are identical with or without hot slots."""

import re

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.plans import physical_plan
from tests.support.settings import FORCE_SKEW_SPLIT_CONF, session_settings
from tests.support.tables import make_log_df
from tracemill.plans.common import compute_machine_slot_loads
from tracemill.plans.evictions.rates import evictions_by_machine_load
from tracemill.sources.schemas import TASK_EVENTS, TASK_USAGE
from tracemill.vocabulary import SLOT, TASK_KEY, TaskEventType


@pytest.fixture(params=[{}, FORCE_SKEW_SPLIT_CONF], ids=["no_hot_slot", "hot_slot"])
def any_skew(request, spark):
    with session_settings(spark, request.param):
        yield


def with_each_field_missing(row: dict) -> list[dict]:
    return [row | {name: None} for name in row]


@pytest.fixture
def usage(spark):
    """Synthetic usage with duplicate and incomplete measurements. Only the first slot has enough rows to be hot."""
    fields = ["machine_id", "start_time", *TASK_KEY, "mean_cpu_usage_rate"]
    measurements = [
        (1, 0, 7, 0, 0.25),
        (1, 0, 7, 0, 0.25),
        (1, SLOT - 1, 7, 0, 0.125),
        (1, 0, 7, 1, 0.25),
        (1, 0, 8, 1, 0.25),
        (1, SLOT, 8, 1, 0.5),
        (1, SLOT + 1, 8, 1, 0.125),
        (1, SLOT, 8, 1, 0.5),
        (1, -1, 7, 0, -0.5),
        (1, -1, 7, 0, -0.25),
        (2, 0, 7, 0, 0.0),
        (2, 0, 7, 1, 0.25),
        (2, 0, 8, 1, 0.25),
    ]
    incomplete_rows = with_each_field_missing(dict(zip(fields, (2, 0, 9, 0, 1.0))))
    return make_log_df(
        spark,
        TASK_USAGE,
        [dict(zip(fields, row)) for row in measurements] + incomplete_rows,
    )


@pytest.fixture
def events(spark):
    """Synthetic evictions: two plus a duplicate in one slot, one in a slot with no usage, and incomplete rows."""
    eviction = {
        "machine_id": 1,
        "job_id": 7,
        "task_index": 0,
        "event_type": TaskEventType.EVICT,
    }
    rows = [eviction | {"event_time": time} for time in [5, 5, 6, 9 * SLOT]]
    return make_log_df(
        spark, TASK_EVENTS, rows + with_each_field_missing(eviction | {"event_time": 7})
    )


def test_slot_load_counts_each_task_once_at_max_rate(any_skew, usage):
    assert_rows_equal(
        compute_machine_slot_loads(usage),
        [(1, -1, 1, -0.25), (1, 0, 3, 0.75), (1, 1, 1, 0.5), (2, 0, 3, 0.5)],
    )


def test_load_buckets_ignore_duplicate_and_incomplete_rows(any_skew, usage, events):
    expected = [(-3, 1, 1, 0, 0, 0.0), (5, 2, 4, 0, 0, 0.0), (7, 1, 3, 1, 2, 2 / 3)]
    assert_rows_equal(evictions_by_machine_load(usage, events), expected)


def test_empty_usage_produces_no_load_buckets(any_skew, spark, events):
    assert_rows_equal(
        evictions_by_machine_load(make_log_df(spark, TASK_USAGE, []), events), []
    )


def test_loads_and_eviction_join_share_one_usage_shuffle_and_sort(spark, usage, events):
    def count_shuffles_and_sorts(df) -> tuple[int, int]:
        plan = physical_plan(df)
        return plan.count("Exchange "), plan.count("Sort ")

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffles_and_sorts(compute_machine_slot_loads(usage)) == (1, 1)
        # The eviction side adds two shuffles and a sort; aggregating by load bucket adds one more shuffle.
        assert count_shuffles_and_sorts(evictions_by_machine_load(usage, events)) == (
            4,
            2,
        )


def test_hot_slot_is_partitioned_by_task_key_before_window(tiny_slices, usage):
    exchange_pattern = r"Exchange hashpartitioning\(machine_id#\w+, slot_no#\w+, job_id#\w+, task_index#\w+"
    assert re.search(
        f"Window .*{exchange_pattern}",
        physical_plan(compute_machine_slot_loads(usage)),
        re.DOTALL,
    )
