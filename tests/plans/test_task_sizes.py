"""Test that larger traces produce more partitions, not larger ones, regardless of spark.sql.shuffle.partitions."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support.compare import assert_rows_equal
from tests.support.plans import physical_plan
from tests.support.settings import SKEW_THRESHOLD_100_CONF, session_settings
from tests.support.tables import frame, make_log_df
from tracemill.operators.timeline import Timeline
from tracemill.plans.resources.requests import memory_overruns
from tracemill.plans.tasks.runs import cpu_time_by_run_outcome, run_cpu_usage
from tracemill.session import TASK_ROWS
from tracemill.sources.schemas import TASK_EVENTS, TASK_USAGE
from tracemill.vocabulary import SECOND, TaskEventType

ROWS_PER_TASK = 100


@pytest.fixture(params=[400, 1600])
def jobs(request, spark):
    with session_settings(
        spark, {TASK_ROWS.name: str(ROWS_PER_TASK), "spark.sql.shuffle.partitions": "2"}
    ):
        yield range(request.param)


@pytest.fixture
def events(spark, jobs):
    """Task events for one task per job, each running for ten seconds."""
    task = {"task_index": 0, "scheduling_class": 1, "resource_req_ram": 0.25}
    rows = [
        {"job_id": job, **task, "event_time": second * SECOND, "event_type": event_type}
        for job in jobs
        for second, event_type in [
            (10, TaskEventType.SCHEDULE),
            (20, TaskEventType.FINISH),
        ]
    ]
    return make_log_df(spark, TASK_EVENTS, rows)


@pytest.fixture
def usage(spark, jobs):
    """Usage measurements overlapping the last four seconds of each run, with every row duplicated."""
    period = {"task_index": 0, "start_time": 16 * SECOND, "end_time": 30 * SECOND}
    rows = [
        {"job_id": job, **period, "mean_cpu_usage_rate": 0.5, "max_memory_usage": 0.75}
        for job in jobs
    ]
    return make_log_df(spark, TASK_USAGE, 2 * rows)


def make_long_lived_task(spark, run_count: int):
    """Return event and usage DataFrames for one task that repeats the fixtures' run pattern `run_count` times."""
    task = {"job_id": -1, "task_index": 0}
    starts = range(0, 30 * SECOND * run_count, 30 * SECOND)
    request = {"scheduling_class": 1, "resource_req_ram": 0.25}
    metrics = {"mean_cpu_usage_rate": 0.5, "max_memory_usage": 0.75}
    events = [
        {
            **task,
            **request,
            "event_time": start + second * SECOND,
            "event_type": event_type,
        }
        for start in starts
        for second, event_type in [
            (10, TaskEventType.SCHEDULE),
            (20, TaskEventType.FINISH),
        ]
    ]
    usage = [
        {
            **task,
            **metrics,
            "start_time": ts + 16 * SECOND,
            "end_time": ts + 30 * SECOND,
        }
        for ts in starts
    ]
    return make_log_df(spark, TASK_EVENTS, events), make_log_df(
        spark, TASK_USAGE, 2 * usage
    )


def get_shuffle_partition_counts(df) -> list[int]:
    """Return the partition count of each shuffle whose keys start with (job_id, task_index)."""
    pattern = (
        r"Exchange hashpartitioning\(job_id#\w+, task_index#\w+, (?:[^ ]+, )*(\d+)\)"
    )
    return [
        int(num_partitions) for num_partitions in re.findall(pattern, physical_plan(df))
    ]


def max_jobs_per_partition(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_run_cpu_usage_has_bounded_partition_size(jobs, events, usage):
    runs = run_cpu_usage(events, usage)
    assert_rows_equal(
        runs, [(2 * job + 1, job, 0, 1, 4, 10 * SECOND, 2.0) for job in jobs]
    )
    assert 4 * max_jobs_per_partition(runs) < 2 * ROWS_PER_TASK


def test_cpu_time_by_outcome_has_bounded_partition_size(jobs, events, usage):
    outcomes = cpu_time_by_run_outcome(events, usage)
    run_count = len(jobs)
    [num_partitions] = re.findall(
        r"job_id#\w+, task_index#\w+, (\d+)\), REPARTITION", physical_plan(outcomes)
    )
    assert_rows_equal(
        outcomes, [(1, 4, run_count, run_count, 10.0 * run_count, 2.0 * run_count, 1.0)]
    )
    assert 4 * run_count / int(num_partitions) < 1.25 * ROWS_PER_TASK


def test_memory_overruns_has_bounded_partition_size(jobs, events, usage):
    overruns = memory_overruns(usage, events)
    assert_rows_equal(overruns, [(job, 0, 1, 1, 16 * SECOND, 3.0) for job in jobs])
    assert 4 * max_jobs_per_partition(overruns) < 2 * ROWS_PER_TASK


def test_cpu_time_by_outcome_has_bounded_partition_size_with_hot_key(
    spark, jobs, events, usage
):
    (hot_events, hot_usage), run_count = (
        make_long_lived_task(spark, 100),
        len(jobs) + 100,
    )
    with session_settings(
        spark, SKEW_THRESHOLD_100_CONF | {"spark.sql.shuffle.partitions": "7"}
    ):
        outcomes = cpu_time_by_run_outcome(
            events.union(hot_events), usage.union(hot_usage)
        )
        assert "_slice" in physical_plan(outcomes)
        assert (
            4 * run_count / min(get_shuffle_partition_counts(outcomes))
            < 1.25 * ROWS_PER_TASK
        )
        assert_rows_equal(
            outcomes,
            [(1, 4, run_count, run_count, 10.0 * run_count, 2.0 * run_count, 1.0)],
        )


def test_colocated_hot_key_has_bounded_partition_size(spark, jobs):
    df = frame(spark, "key int, time bigint", [(0, time) for time in jobs])
    with session_settings(spark, SKEW_THRESHOLD_100_CONF):
        distinct_df = Timeline(df, ["key"], ["time"]).colocate(df).distinct()
        assert max_jobs_per_partition(distinct_df) < 2 * ROWS_PER_TASK


def test_colocate_skips_shuffle_for_heavily_duplicated_rows(spark, jobs):
    df = frame(spark, "key int, time bigint", [(0, i % 2) for i in jobs])
    with session_settings(spark, SKEW_THRESHOLD_100_CONF):
        assert "Exchange" not in physical_plan(
            Timeline(df, ["key"], ["time"]).colocate(df)
        )


def test_memory_overruns_splits_hot_key_with_small_share_of_rows(
    spark, jobs, events, usage
):
    run_count = len(jobs) // 10
    hot_events, hot_usage = make_long_lived_task(spark, run_count)
    expected = [(job, 0, 1, 1, 16 * SECOND, 3.0) for job in jobs] + [
        (-1, 0, run_count, run_count, 16 * SECOND, 3.0)
    ]
    with session_settings(spark, SKEW_THRESHOLD_100_CONF):
        overruns = memory_overruns(usage.union(hot_usage), events.union(hot_events))
        [num_partitions] = re.findall(
            r"_slice_\d+#\w+, (\d+)\), REPARTITION", physical_plan(overruns)
        )
        assert_rows_equal(overruns, expected)
    assert 4 * (len(jobs) + run_count) / int(num_partitions) < 1.25 * ROWS_PER_TASK
