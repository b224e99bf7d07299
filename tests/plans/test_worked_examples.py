"""Test task run analyses against hand-computed results, with rows on both sides of every boundary."""

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.parallel import run_selected_cases
from tests.support.settings import FORCE_SKEW_SPLIT_CONF, create_isolated_session
from tests.support.tables import make_log_df
from tracemill.plans.evictions.preemption import preemption_cascades, preemption_matrix
from tracemill.plans.machines.availability import machine_removal_impact
from tracemill.plans.machines.capacity import (
    machine_overcommit,
    machine_utilization_hourly,
)
from tracemill.plans.tasks.runs import cpu_time_by_run_outcome
from tracemill.plans.workload.placement import (
    job_colocation_pairs,
    job_placement_spread,
)
from tracemill.sources.schemas import MACHINE_EVENTS, TASK_EVENTS, TASK_USAGE
from tracemill.vocabulary import AFTER_TRACE_END, HOUR, SECOND, SLOT

SCHEDULE = 1
EVICT = 2
FAIL = 3
FINISH = 4
KILL = 5


def make_task_event(
    task_key: tuple,
    second: float,
    event_type: int,
    machine_id: int | None = 1,
    **values,
) -> dict:
    ids = {"job_id": task_key[0], "task_index": task_key[1], "machine_id": machine_id}
    return {
        **ids,
        "event_time": round(second * SECOND),
        "event_type": event_type,
        **values,
    }


def run(
    task_key: tuple,
    start: float,
    end: float,
    outcome: int = FINISH,
    machine_id: int | None = 1,
    **values,
) -> list:
    """Build a run's start and end events. Only the start determines the machine, so the end uses a different ID."""
    return [
        make_task_event(task_key, start, SCHEDULE, machine_id, **values),
        make_task_event(task_key, end, outcome, 99),
    ]


def make_task_events_df(spark, *runs: list):
    return make_log_df(
        spark, TASK_EVENTS, [event for events in runs for event in events]
    )


def make_machine_events_df(spark, *rows: tuple):
    columns = ["machine_id", "event_time", "event_type", "capacity_cpu"]
    events = [
        dict(zip(columns, (machine_id, second * SECOND, *rest)))
        for machine_id, second, *rest in rows
    ]
    return make_log_df(spark, MACHINE_EVENTS, events)


def sample(
    task_key: tuple,
    start: int,
    end: int,
    cpu_rate: float | None,
    machine_id: int | None = 1,
) -> dict:
    times = {"start_time": start * SECOND, "end_time": end * SECOND}
    return {
        "job_id": task_key[0],
        "task_index": task_key[1],
        "machine_id": machine_id,
        "mean_cpu_usage_rate": cpu_rate,
        **times,
    }


def overcommit(spark):
    task_events_df = make_task_events_df(
        spark,
        # Machine 1: 0.1 + 0.2 must not exceed 0.3. Capacity is 0.25 from second 8, set by the later of two tied events.
        run((1, 0), 0, 10, resource_req_cpu=0.1),
        run((1, 1), 5, 20, resource_req_cpu=0.2),
        run((1, 2), 10, 12),
        run((1, 3), 6, 6, resource_req_cpu=9.0),
        run((1, 4), 0, 50, machine_id=None, resource_req_cpu=9.0),
        # Machine 2: an extreme request must not affect the running total after its run ends.
        run((2, 0), 0, 10, machine_id=2, resource_req_cpu=1e18),
        run((2, 1), 5, 110, machine_id=2, resource_req_cpu=0.75),
        run((2, 2), 200, 210, machine_id=2, resource_req_cpu=0.5),
        # Machine 3: capacity is unknown before second 7.
        run((3, 0), 0, 10, machine_id=3, resource_req_cpu=2.0),
    )
    capacity_events = [
        (1, 0, 0, 0.3),
        (1, 8, 2, 5.0),
        (1, 8, 1, 0.25),
        (1, 9, 2, None),
        (2, 0, 0, 0.5),
        (3, 7, 0, 1.0),
    ]
    expected = [
        (1, 2, 0.3, 20.0, 2.0),
        (2, 2, 1e18, 120.0, 110.0),
        (3, 1, 2.0, 10.0, 3.0),
    ]
    return (
        machine_overcommit(
            task_events_df, make_machine_events_df(spark, *capacity_events)
        ),
        expected,
    )


def cpu_time(spark):
    task_events_df = make_task_events_df(
        spark,
        run((1, 0), 0, 10, FAIL, scheduling_class=3),
        run((1, 0), 20, 30, EVICT, scheduling_class=0),
        run((1, 0), 30, 40, FINISH, scheduling_class=0),
        run((2, 0), 10, 20, KILL),
        run((2, 1), 10, 20, KILL),
    )
    samples = [
        sample((1, 0), 0, 10, 1e18),
        # A duplicated sample spanning the end of the first run, the gap, the second run and half of the third.
        *[sample((1, 0), 5, 35, 0.3)] * 2,
        sample((1, 0), 38, 60, 0.25, machine_id=7),
        # Edge cases, in order: adjacent to the run without overlap, null rate, reversed interval, zero usage.
        *[
            sample((2, 0), 0, 10, 1.0),
            sample((2, 0), 10, 20, None),
            sample((2, 0), 15, 12, 1.0),
        ],
        sample((2, 1), 12, 13, 0.0),
    ]
    expected = [
        (3, FAIL, 1, 1, 10.0, 1e19, 1.0),
        (0, EVICT, 1, 1, 10.0, 3.0, 0.6),
        (0, FINISH, 1, 1, 10.0, 2.0, 0.4),
        (None, KILL, 2, 1, 20.0, 0.0, None),
    ]
    return (
        cpu_time_by_run_outcome(
            task_events_df, make_log_df(spark, TASK_USAGE, samples)
        ),
        expected,
    )


def hourly_utilization(spark):
    last_sample = sample((1, 0), 0, 0, 0.6, machine_id=2) | {
        "start_time": AFTER_TRACE_END - SLOT,
        "end_time": AFTER_TRACE_END,
    }
    usage_df = make_log_df(
        spark,
        TASK_USAGE,
        [
            sample((1, 0), 1800, 7200, 0.5),
            sample((1, 1), 3600, 3601, None),
            last_sample,
        ],
    )
    hourly_df = machine_utilization_hourly(
        usage_df, make_machine_events_df(spark, (1, 3600, 0, 0.25))
    )
    last_hour, offset_in_hour = divmod(AFTER_TRACE_END, HOUR)
    expected = [
        (1, 0, 1, 0.25, None),
        (1, 1, 2, 0.5, 2.0),
        (2, last_hour - 1, 1, 0.6 * (SLOT - offset_in_hour) / HOUR, None),
        (2, last_hour, 1, 0.6 * offset_in_hour / HOUR, None),
    ]
    return (
        hourly_df.select(
            "machine_id", "hour_no", "sample_count", "cpu_used", "cpu_utilization"
        ),
        expected,
    )


def hourly_utilization_up_to_a_horizon(spark):
    usage_df = make_log_df(
        spark, TASK_USAGE, [sample((1, 0), 0, 0, 0.5) | {"end_time": AFTER_TRACE_END}]
    )
    hourly_df = machine_utilization_hourly(
        usage_df, make_machine_events_df(spark), horizon=HOUR + HOUR // 2
    )
    return hourly_df.select("hour_no", "cpu_used"), [(0, 0.5), (1, 0.25)]


def removal_impact(spark):
    task_events_df = make_task_events_df(
        spark,
        run((1, 0), 10, 100, EVICT),
        run((1, 1), 100, 160, EVICT),
        run((2, 0), 50, 160.000001, EVICT),
        run((2, 1), 50, 110, KILL),
        run((3, 0), 0, 99.999999, EVICT),
        run((3, 1), 100.000001, 120, EVICT),
        run((4, 0), 0, 101, EVICT, machine_id=2),
    )
    machine_events_df = make_machine_events_df(
        spark, (1, 100, 1), (1, 100, 1), (1, 150, 1), (1, 500, 1), (2, 100, 2)
    )
    metrics_by_second = {
        100: (4, 2, 2, 150.0),
        150: (2, 2, 2, 170.000001),
        500: (0, 0, 0, 0.0),
    }
    expected = [
        (1, second * SECOND, *metrics) for second, metrics in metrics_by_second.items()
    ]
    return machine_removal_impact(machine_events_df, task_events_df), expected


def colocation(spark):
    task_events_df = make_task_events_df(
        spark,
        *[run((1, 0), 0, 10), run((1, 1), 4, 10), run((2, 0), 4, 20)],
        # Job 3 starts as job 1 ends and overlaps job 2. Job 4 has zero duration; jobs 5 and 6 have a null machine_id.
        *[run((3, 0), 10, 11), run((4, 0), 5, 5)],
        *[run((5, 0), 0, 9, machine_id=None), run((6, 0), 0, 9, machine_id=None)],
        *[
            run((2, 1), 0, 3, machine_id=2),
            run((1, 2), 1, 2, machine_id=2),
            run((1, 2), 2, 9, machine_id=2),
        ],
    )
    return job_colocation_pairs(task_events_df), [(1, 2, 4, 2, 14.0), (2, 3, 1, 1, 1.0)]


def placement(spark):
    task_events_df = make_task_events_df(
        spark,
        # Tasks 0 and 1 start together, 2 starts while both are running, and 3 starts exactly when the last one ends.
        *[
            run((1, index), *times, constraint_flag=1)
            for index, times in enumerate([(0, 10), (0, 8), (5, 9), (10, 12)])
        ],
        run((1, 4), 6, 7, constraint_flag=0),
        run((1, 0), 20, 30, machine_id=2, constraint_flag=1),
        run((1, 5), 1, 2, machine_id=None, constraint_flag=1),
        # Job 2 overlaps only job 1, and its two machines tie although one has more runs.
        *[
            run((2, 0), 21, 22, machine_id=2, constraint_flag=1),
            run((2, 0), 23, 24, machine_id=2),
            run((2, 1), 1, 2),
        ],
    )
    return job_placement_spread(task_events_df), [
        (1, 6, 5, 2, 1, 1.0, 1),
        (2, 3, 2, 2, 1, 0.5, 0),
    ]


def make_preemption_chain(spark):
    """Build a chain: job 9 evicts job 5, which evicts two job 1 tasks on machine 2, one of which evicts job 0."""
    events = [
        make_task_event((5, 0), 10, EVICT, 1, priority=5),
        make_task_event((5, 0), 10, EVICT, 1, priority=5),
        make_task_event((6, 0), 10, SCHEDULE, 1, priority=5),
        make_task_event((9, 0), 11, SCHEDULE, 1, priority=9),
        make_task_event((8, 0), 11, SCHEDULE, 1, priority=8),
        make_task_event((1, 0), 20, EVICT, 2, priority=1),
        make_task_event((1, 1), 19, EVICT, 2, priority=1),
        make_task_event((2, 0), 18.999999, EVICT, 2, priority=1),
        make_task_event((2, 1), 20.000001, EVICT, 2, priority=1),
        make_task_event((5, 0), 20, SCHEDULE, 2, priority=5),
        # This eviction is no later than the preempting task's own eviction, so it starts a new cascade.
        make_task_event((0, 0), 20, EVICT, 3, priority=0),
        make_task_event((1, 0), 20, SCHEDULE, 3, priority=1),
        make_task_event((3, 0), 20, EVICT, 3),
    ]
    return make_task_events_df(spark, events)


def who_displaces_whom(spark):
    expected = [
        (5, 9, 1, 1, 1.0),
        (1, 5, 2, 1, 0.5),
        (1, None, 2, 1, 0.5),
        (0, 1, 1, 1, 1.0),
    ]
    return preemption_matrix(make_preemption_chain(spark)), expected


def cascades(spark):
    expected = [
        (1, 5, 0, 4, None, 1, 0, 3),
        (6, 1, 0, 10, 1, 1, 1, 3),
        (7, 1, 1, 10, 1, 1, 1, 3),
        (8, 2, 0, None, None, 8, 0, 1),
        (9, 2, 1, None, None, 9, 0, 1),
        (11, 0, 0, 12, None, 11, 0, 1),
    ]
    return preemption_cascades(make_preemption_chain(spark)), expected


EXAMPLES = [
    *[
        overcommit,
        cpu_time,
        hourly_utilization,
        hourly_utilization_up_to_a_horizon,
        removal_impact,
    ],
    *[colocation, placement, who_displaces_whom, cascades],
]
SETTINGS = {
    "whole_keys": {},
    "hot_keys_split": {**FORCE_SKEW_SPLIT_CONF, "spark.sql.shuffle.partitions": "3"},
}
CASES = {
    f"{example.__name__}-{name}": (example, SETTINGS[name])
    for example in EXAMPLES
    for name in SETTINGS
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    def run_case(case: str) -> None:
        example, conf = CASES[case]
        assert_rows_equal(*example(create_isolated_session(spark, conf)))

    return run_selected_cases(request, run_case)


@pytest.mark.parametrize("case", CASES)
def test_result_matches_hand_computed_rows(comparisons, case):
    comparisons[case].result()
