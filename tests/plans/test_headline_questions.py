"""Property-based tests and physical plan checks for the five overview analyses."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.compare import assert_rows_equal
from tests.support.plans import physical_plan
from tests.support.settings import session_settings
from tests.support.tables import make_log_df
from tracemill.plans.overview import questions
from tracemill.sources.schemas import MACHINE_EVENTS, TASK_EVENTS, TASK_USAGE

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def log_strategy(**columns):
    fields = {
        name: st.sampled_from([*values, *values, None])
        for name, values in columns.items()
    }
    return st.lists(st.fixed_dictionaries(fields), min_size=15, max_size=40)


machine_logs = log_strategy(
    event_time=[0, 1, 5, 9, 2**63 - 1],
    machine_id=[1, 2, 3],
    event_type=[0, 1, 2],
    platform_id=["p"],
    capacity_cpu=[0.5, 1.0],
)
task_logs = log_strategy(
    job_id=[1, 2], task_index=[0], event_type=[2, 4], resource_req_disk=[0.0, 0.25, 1.0]
)
usage_logs = log_strategy(
    job_id=[1, 2], task_index=[0], mean_local_disk_space_used=[0.0, 0.5]
)


@few_examples
@given(machine_logs)
def test_each_machine_with_complete_attributes_is_counted_once(spark, events):
    counts = questions.cpu_capacity_distribution(
        make_log_df(spark, MACHINE_EVENTS, events)
    ).collect()
    valid_machine_ids = {
        event["machine_id"]
        for event in events
        if None not in {**event, "event_time": 0}.values()
    }
    assert sum(row.machine_count for row in counts) == len(valid_machine_ids)


@few_examples
@given(machine_logs)
def test_uptime_and_downtime_sum_to_observed_time(spark, events):
    times_by_machine = {}
    for event in events:
        if event["event_time"] is not None:
            times_by_machine.setdefault(event["machine_id"], []).append(
                event["event_time"]
            )
    totals = questions.machine_downtime(
        make_log_df(spark, MACHINE_EVENTS, events)
    ).first()
    assert totals.time_running + totals.time_down == sum(
        max(times) - min(times) for times in times_by_machine.values()
    )


@few_examples
@given(task_logs, usage_logs)
def test_disk_ratios_ignore_duplicates_and_row_order(spark, events, usage):
    def compute_ratios(event_rows, usage_rows):
        logs = make_log_df(spark, TASK_EVENTS, event_rows), make_log_df(
            spark, TASK_USAGE, usage_rows
        )
        return questions.disk_usage_by_outcome(*logs)

    assert_rows_equal(
        compute_ratios(events[::-1] + events[:5], usage * 2),
        compute_ratios(events, usage),
    )


@pytest.mark.parametrize(
    "query, shuffles, columns_read",
    [
        (questions.query_cpu_capacity_distribution, 2, [6]),
        (questions.query_machine_downtime, 2, [4]),
        (questions.query_scheduling_class_distribution, 1, [1, 1]),
        (questions.query_eviction_probability, 2, [6]),
        (questions.query_disk_usage_by_outcome, 2, [4, 3]),
    ],
)
def test_plans_scan_each_log_once_with_expected_shuffle_count(
    spark, realistic_trace, query, shuffles, columns_read
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(query(spark, realistic_trace))
    assert plan.count("Exchange ") == shuffles
    assert [
        fields.count(":") for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ] == columns_read
    assert not re.search("Python|Pandas|Join|Cartesian", plan)


def test_machine_events_can_be_processed_in_arrival_order(spark):
    base_event = {"machine_id": 1, "platform_id": "p"}
    rows = [(10, 1, 0.5), (0, 0, 1.0), (30, 0, 0.5)]
    events = [
        base_event | dict(zip(["event_time", "event_type", "capacity_cpu"], row))
        for row in rows
    ]
    events = make_log_df(spark, MACHINE_EVENTS, events)
    assert_rows_equal(questions.cpu_capacity_distribution(events), [(1.0, 1)])
    assert_rows_equal(
        questions.cpu_capacity_distribution(events, order=["seq"]), [(0.5, 1)]
    )
    assert questions.machine_downtime(events).first()[:2] == (10, 20)
    assert questions.machine_downtime(events, order=["seq"]).first()[:2] == (30, -10)
