"""Test the analyses that solve linear systems against in-memory reference solvers on the same data."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.support.compare import assert_rows_equal, fetch_sql_rows
from tests.support.plans import physical_plan
from tests.support.settings import session_settings
from tests.support.tables import frame, make_log_df
from tracemill import scratch
from tracemill.operators import skew
from tracemill.operators.effects import ConvergenceError, fit_ridge_effects
from tracemill.plans.machines.speed import (
    query_slow_machine_effects,
    slow_machine_effects,
)
from tracemill.plans.tasks.lifecycle import (
    eventual_task_outcomes,
    query_eventual_task_outcomes,
)
from tracemill.session import BROADCAST_ROWS
from tracemill.sources.schemas import TASK_EVENTS, TASK_USAGE

TRACES = ["realistic_trace", "messy_trace", "empty_trace"]


def solve_slowdowns_dense(trace_dir) -> list[tuple]:
    observations = fetch_sql_rows(
        trace_dir,
        """SELECT job_id, machine_id, avg(ln(cycles_per_instruction)) - avg(avg(ln(cycles_per_instruction))) OVER ()
           FROM task_usage WHERE job_id IS NOT NULL AND machine_id IS NOT NULL AND cycles_per_instruction > 0
           GROUP BY job_id, machine_id""",
    )
    levels = sorted(
        {
            level
            for job, machine, _ in observations
            for level in [("job", job), ("machine", machine)]
        }
    )
    col_index = {level: index for index, level in enumerate(levels)}
    design = np.zeros((len(observations), len(levels)))
    for row_index, (job, machine, _) in enumerate(observations):
        design[row_index, [col_index["job", job], col_index["machine", machine]]] = 1
    effects = np.linalg.solve(
        design.T @ design + np.eye(len(levels)),
        design.T @ [y for _, _, y in observations],
    )
    job_counts = Counter(machine for _, machine, _ in observations)
    return [
        (machine, count, math.exp(effects[col_index["machine", machine]]))
        for machine, count in job_counts.items()
    ]


@pytest.mark.parametrize("trace", TRACES)
def test_machine_effects_match_dense_ridge_solution(spark, request, trace):
    trace_dir = request.getfixturevalue(trace)
    assert_rows_equal(
        query_slow_machine_effects(spark, trace_dir), solve_slowdowns_dense(trace_dir)
    )


def test_machine_slowdown_controls_for_job_effects(spark):
    usage = [
        {
            "job_id": job,
            "machine_id": machine,
            "cycles_per_instruction": (4.0 if job < 10 else 1.0) * slowdown_factor,
        }
        for machine, slowdown_factor in enumerate([1.0, 1.5, *[1.0] * 12])
        for job in range(10 if machine == 0 else 20)
    ]
    effects = slow_machine_effects(make_log_df(spark, TASK_USAGE, usage))
    slowdown = {row.machine_id: row.slowdown for row in effects.collect()}
    assert slowdown[1] > 1.35
    assert slowdown[0] == pytest.approx(slowdown[2], abs=0.1)


def test_solver_reuses_skew_detection_and_cleans_up_old_iterations(
    spark, tiny_slices, tmp_path, monkeypatch
):
    skew_checks = []
    sample_if_skewed = skew.sample_if_skewed
    monkeypatch.setattr(
        skew,
        "sample_if_skewed",
        lambda *args: skew_checks.append(args) or sample_if_skewed(*args),
    )
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    rows = [(a, b, float(a * b % 5)) for a in range(4) for b in range(6) if (a + b) % 5]
    effects = (
        fit_ridge_effects(frame(spark, "a int, b int, y double", rows), "a", "b", "y")
        .orderBy("a")
        .collect()
    )

    a, b, y = np.array(rows).T
    design = np.hstack([np.eye(4)[a.astype(int)], np.eye(6)[b.astype(int)]])
    expected = np.linalg.solve(
        design.T @ design + np.eye(10), design.T @ (y - y.mean())
    )[:4]
    assert [row.effect for row in effects] == pytest.approx(expected, abs=1e-9)
    assert len(skew_checks) == 3
    assert len(list(tmp_path.iterdir())) <= 8


def test_solver_does_not_rebroadcast_small_vectors_each_iteration(spark, monkeypatch):
    plans = []

    def materialize_spy(df, **aggregates):
        plans.append(physical_plan(df))
        return scratch.materialize_and_measure(df, **aggregates)

    monkeypatch.setattr(
        "tracemill.operators.effects.materialize_and_measure", materialize_spy
    )
    observations = frame(spark, "a int, b int, y double", [(1, 1, 1.0), (2, 1, 3.0)])
    with session_settings(spark, {BROADCAST_ROWS.name: "3"}):
        assert_rows_equal(
            fit_ridge_effects(observations, "a", "b", "y"), [(1, 1, -0.5), (2, 1, 0.5)]
        )
    iteration_plans = [plan for plan in plans if "Join" in plan]
    assert len(iteration_plans) == 2
    assert not any("Broadcast" in plan for plan in iteration_plans)


def test_solver_raises_when_not_converged(spark):
    observations = frame(spark, "a int, b int, y double", [(1, 1, 1.0), (2, 1, 3.0)])
    with pytest.raises(ConvergenceError):
        fit_ridge_effects(observations, "a", "b", "y", max_iterations=1)


def solve_outcomes_iteratively(trace_dir) -> list[tuple]:
    transitions = fetch_sql_rows(
        trace_dir,
        """SELECT *, count(*) FROM (
               SELECT first(scheduling_class) OVER task, event_type, lead(event_type) OVER task
               FROM ({{plans/recorded_task_events}}) WHERE event_type IS NOT NULL
               WINDOW task AS (PARTITION BY job_id, task_index ORDER BY event_time, seq))
           GROUP BY ALL""",
    )
    visits, finish_probs, evictions = Counter(), Counter(), Counter()
    for group, state, _, count in transitions:
        visits[group, state] += count
    for _ in range(5000):
        previous, finish_probs, evictions = (
            (finish_probs, evictions),
            Counter(),
            Counter(),
        )
        for group, state, next_state, count in transitions:
            prob = count / visits[group, state]
            finish_probs[group, state] += prob * (
                (state == 4 and next_state is None) + previous[0][group, next_state]
            )
            evictions[group, state] += prob * (
                (next_state == 2) + previous[1][group, next_state]
            )
    return [
        (*key, count, finish_probs[key], evictions[key])
        for key, count in visits.items()
    ]


@pytest.mark.parametrize("trace", TRACES)
def test_outcomes_match_fixed_point_iteration(spark, request, trace):
    trace_dir = request.getfixturevalue(trace)
    assert_rows_equal(
        query_eventual_task_outcomes(spark, trace_dir),
        solve_outcomes_iteratively(trace_dir),
    )


def test_unreachable_outcomes_are_exactly_zero(spark):
    event_types = [0, 1, 2, 0, 1, 2, 0, 1, 3, 9, 3, 9]
    events = [
        {"job_id": 1, "task_index": 0, "event_time": 7, "event_type": code}
        for code in event_types
    ]
    rows = {
        row.event_type: row
        for row in eventual_task_outcomes(
            make_log_df(spark, TASK_EVENTS, events)
        ).collect()
    }
    assert {
        (row.scheduling_class, row.finish_probability) for row in rows.values()
    } == {(None, 0.0)}
    assert [rows[code].expected_evictions for code in (0, 3, 9)] == [
        pytest.approx(2),
        0.0,
        0.0,
    ]
