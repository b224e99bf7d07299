"""Test that clustering, anomaly detection and eviction odds ratios recover known patterns in synthetic data."""

import math
import random

import numpy as np
import pytest

from tests.support.compare import assert_rows_equal, fetch_sql_rows
from tests.support.tables import make_log_df, write_log
from tracemill.models.anomalies import (
    NormalBehaviour,
    machine_anomaly_detection,
    build_machine_hour_features,
)
from tracemill.models.eviction_factors import (
    estimate_eviction_odds_ratios,
    get_runs_with_usage,
)
from tracemill.models.workloads import (
    MEAN_USAGE_FEATURES,
    cluster_tasks,
    workload_clusters,
)
from tracemill.sources.logs import Trace
from tracemill.sources.schemas import MACHINE_EVENTS, TASK_EVENTS, TASK_USAGE
from tracemill.vocabulary import HOUR, RESOURCES, SLOT, TASK_KEY


def test_clusters_are_compact_and_centroids_are_written(spark, large_trace, tmp_path):
    tasks_pdf = workload_clusters(spark, large_trace, str(tmp_path)).toPandas()
    means = tasks_pdf[list(MEAN_USAGE_FEATURES)]
    cluster_ids = tasks_pdf["cluster_id"]
    scaled = (means - means.mean()) / means.std(ddof=0)
    distances = (
        (scaled.to_numpy()[:, None] - scaled.groupby(cluster_ids).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assert sorted(cluster_ids.unique()) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.97
    assert (
        distances[np.arange(len(tasks_pdf)), cluster_ids].sum()
        <= 0.6 * (scaled**2).sum().sum()
    )
    centroids = [
        (int(cluster_id), len(rows), *rows.mean())
        for cluster_id, rows in means.groupby(cluster_ids)
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "clusters")), centroids)


def test_every_task_with_complete_features_is_clustered(spark, messy_trace):
    expected_sql = """FROM (SELECT job_id, task_index, avg(mean_cpu_usage_rate), avg(canonical_memory_usage),
                               avg(mean_local_disk_space_used) FROM task_usage GROUP BY ALL)
                  WHERE COLUMNS(*) IS NOT NULL"""
    tasks_df = cluster_tasks(Trace(spark, messy_trace).task_usage())
    assert_rows_equal(
        tasks_df.where("cluster_id BETWEEN 0 AND 4").drop("cluster_id"),
        fetch_sql_rows(messy_trace, expected_sql),
    )


@pytest.mark.parametrize(
    "cpu_rates, clusters", [([], 0), ([0.1, 0.1, 0.1], 1), ([0.1, 0.1, 0.7], 2)]
)
def test_identical_tasks_share_a_cluster(spark, cpu_rates, clusters):
    base_usage = dict.fromkeys(MEAN_USAGE_FEATURES.values(), 0.1)
    usage = [
        {**base_usage, "job_id": 1, "task_index": n, "mean_cpu_usage_rate": rate}
        for n, rate in enumerate(cpu_rates)
    ]
    assert (
        cluster_tasks(make_log_df(spark, TASK_USAGE, usage))
        .select("cluster_id")
        .distinct()
        .count()
        == clusters
    )


def test_injected_anomalies_rank_first_with_correct_main_feature(spark, tmp_path):
    rng, usage = random.Random(0), {}
    for machine_id in range(40):
        for hour_no in range(25):
            load = rng.uniform(0.02, 0.6)
            usage[machine_id, hour_no] = {
                "machine_id": machine_id,
                "start_time": hour_no * HOUR,
                "end_time": (hour_no + 1) * HOUR,
                **{
                    name: load * rng.uniform(0.9, 1.1)
                    for name in MEAN_USAGE_FEATURES.values()
                },
                "cycles_per_instruction": rng.choice([None, rng.uniform(1, 2)]),
            }
    usage[3, 3]["cycles_per_instruction"] = 90.0
    usage[5, 5] |= {
        "mean_cpu_usage_rate": 0.02,
        "mean_local_disk_space_used": 0.02,
        "canonical_memory_usage": 0.6,
    }
    burst_failures = [
        {"machine_id": 7, "event_time": 7 * HOUR + n, "event_type": 3}
        for n in range(30)
    ]
    baseline_failures = [
        {"machine_id": n, "event_time": 9 * HOUR, "event_type": 3} for n in range(40)
    ]
    write_log(
        tmp_path,
        TASK_USAGE,
        [*usage.values(), {"machine_id": None}, {"machine_id": 1, "start_time": 5}],
    )
    write_log(tmp_path, TASK_EVENTS, burst_failures + baseline_failures)
    machines = [
        {"machine_id": n, "event_time": 0, "capacity_cpu": n % 2, "capacity_mem": 1.0}
        for n in range(30)
    ]
    write_log(tmp_path, MACHINE_EVENTS, machines)

    ranked_df = machine_anomaly_detection(
        spark, str(tmp_path), str(tmp_path / "out")
    ).orderBy("rank_no")
    rows = ranked_df.collect()
    assert [row.rank_no for row in rows] == list(range(1, len(usage) + 1))
    assert {(row.machine_id, row.hour_no, row.main_feature) for row in rows[:3]} == {
        (3, 3, "cycles_per_instruction"),
        (5, 5, "canonical_memory_usage"),
        (7, 7, "task_failures"),
    }
    assert rows[0].is_anomaly and not rows[3].is_anomaly
    rescored_df = NormalBehaviour.load(spark, str(tmp_path / "out" / "model")).score(
        ranked_df.drop("score", "main_feature")
    )
    assert_rows_equal(
        rescored_df.select("rank_no", "score"), ranked_df.select("rank_no", "score")
    )


@pytest.mark.parametrize("trace", ["messy_trace", "empty_trace"])
def test_every_machine_hour_gets_a_finite_score(spark, request, tmp_path, trace):
    rows = machine_anomaly_detection(
        spark, request.getfixturevalue(trace), str(tmp_path)
    ).collect()
    assert all(math.isfinite(row.score) and row.main_feature for row in rows)
    assert len({(row.machine_id, row.hour_no) for row in rows}) == len(rows)


def test_odds_ratios_recover_true_effect_and_adjust_for_confounding(spark):
    """Disk overuse triples eviction odds. CPU overuse has no effect but correlates with the most evicted priority."""
    rng, events, usage = random.Random(1), [], []
    for index in range(8000):
        priority = rng.choice([0, 9])
        overuses = {
            "cpu": rng.random() < (0.1 if priority else 0.7),
            "ram": False,
            "disk": rng.random() < 0.3,
        }
        odds = (0.1 if priority else 1.0) * (3 if overuses["disk"] else 1)
        task = {
            "job_id": 1,
            "task_index": index,
            "machine_id": 1,
            "priority": priority,
            "scheduling_class": 0,
        }
        start = index * SLOT
        requests = {resource.request: 0.2 for resource in RESOURCES}
        end_type = 2 if rng.random() < odds / (1 + odds) else 4
        events.append({**task, **requests, "event_time": start, "event_type": 1})
        events.append({**task, "event_time": start + SLOT, "event_type": end_type})
        metrics = {
            resource.measure: 0.3 if overuses[resource.name] else 0.1
            for resource in RESOURCES
        }
        usage.append({**task, **metrics, "start_time": start, "end_time": start + SLOT})
    machines_df = make_log_df(
        spark, MACHINE_EVENTS, [{"machine_id": 1, "event_time": 0, "capacity_cpu": 1.0}]
    )

    runs_df = get_runs_with_usage(
        make_log_df(spark, TASK_EVENTS, events),
        make_log_df(spark, TASK_USAGE, usage),
        machines_df,
    )
    terms = {row.term: row for row in estimate_eviction_odds_ratios(runs_df).collect()}
    assert (
        terms["overuses_disk"].odds_ratio_low
        < 3
        < terms["overuses_disk"].odds_ratio_high
        < 4
    )
    assert (
        terms["overuses_cpu"].odds_ratio_low < 1 < terms["overuses_cpu"].odds_ratio_high
    )
    assert terms["overuses_cpu"].crude_odds_ratio > 2
    assert terms["overuses_ram"].odds_ratio is None
    assert terms["priority_9"].run_count == 8000


def test_usage_sample_is_assigned_to_latest_overlapping_run(spark, messy_trace):
    trace = Trace(spark, messy_trace)
    runs_df = get_runs_with_usage(
        trace.task_events(), trace.task_usage(), trace.machine_events()
    )
    expected_sql = """
        SELECT job_id, task_index, start_seq, max(mean_cpu_usage_rate) FROM (
            SELECT u.*, r.start_seq, r.end_time AS run_end, r.end_type
            FROM (SELECT *, row_number() OVER () AS id FROM ({{plans/distinct_cpu_samples}})) u
            JOIN ({{plans/tasks/runs}}) r USING (job_id, task_index)
            WHERE u.machine_id IS NOT NULL AND r.end_type IS NOT NULL AND r.start_time < u.end_time
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY r.start_time DESC, r.start_seq DESC) = 1)
        WHERE start_time < run_end AND end_type <> 3 GROUP BY ALL"""
    expected_rows = fetch_sql_rows(messy_trace, expected_sql)
    measured_runs_df = runs_df.where("sample_count > 0 AND end_type != 3")
    assert_rows_equal(
        measured_runs_df.select(*TASK_KEY, "start_seq", "mean_cpu_usage_rate"),
        expected_rows,
    )

    terms = {row.term: row for row in estimate_eviction_odds_ratios(runs_df).collect()}
    run_counts_sql = (
        "SELECT count(end_type), count_if(end_type = 3) FROM ({{plans/tasks/runs}})"
    )
    [(ended_count, failed_count)] = fetch_sql_rows(messy_trace, run_counts_sql)
    counts = {
        (row.run_count, row.unmeasured_runs, row.failed_runs) for row in terms.values()
    }
    assert counts == {
        (
            len(expected_rows),
            ended_count - failed_count - len(expected_rows),
            failed_count,
        )
    }
    assert sum(row.is_overuse and row.odds_ratio > 0 for row in terms.values()) == 3
    assert terms["overuses_disk_unknown"].term_mean > 0


def test_within_job_correlation_widens_confidence_interval(spark):
    def compute_log_ci_width(job_id_col: str) -> float:
        base_df = spark.range(2000).selectExpr("id", "id % 20 AS lot")
        runs_df = base_df.selectExpr(
            f"{job_id_col} AS job_id",
            "IF(lot % 5 < 2, 2, 4) AS end_type",
            *[
                f"0 AS {name}"
                for name in [
                    "start_time",
                    "end_time",
                    "priority",
                    "scheduling_class",
                    "machine_load",
                ]
            ],
            *[f"lot % 2 * {int(r.name == 'disk')} AS {r.measure}" for r in RESOURCES],
            *[f"0.5 AS {r.request}" for r in RESOURCES],
            "1 AS sample_count",
        )
        row = (
            estimate_eviction_odds_ratios(runs_df)
            .where("term = 'overuses_disk'")
            .first()
        )
        return math.log(row.odds_ratio_high / row.odds_ratio_low)

    assert compute_log_ci_width("lot") == pytest.approx(
        10 * compute_log_ci_width("id"), rel=0.05
    )


def test_long_sample_is_split_across_hours_and_unknown_capacity_gives_null_utilization(
    spark,
):
    metrics = {"mean_cpu_usage_rate": 0.25, "mean_disk_io_time": 0.5}
    usage_df = make_log_df(
        spark,
        TASK_USAGE,
        [{"machine_id": 1, "start_time": HOUR // 2, "end_time": 3 * HOUR, **metrics}],
    )
    machines_df = make_log_df(
        spark,
        MACHINE_EVENTS,
        [{"machine_id": 1, "event_time": HOUR, "capacity_cpu": 0.5}],
    )
    hourly_df = build_machine_hour_features(
        usage_df, make_log_df(spark, TASK_EVENTS, []), machines_df
    )
    assert_rows_equal(
        hourly_df.select("hour_no", *metrics),
        [(0, None, 0.25), (1, 0.5, 0.5), (2, 0.5, 0.5)],
    )
