"""Tests for usage compaction, the hourly rollup and task sampling."""

import math

from tests.support.compare import assert_rows_equal, fetch_sql_rows
from tests.support.faults import stop_before_writing
from tests.support.tables import write_log, write_shards
from tracemill.jobs.sampling import is_sampled, sample_trace_by_task
from tracemill.jobs.usage_tables import (
    compact_task_usage,
    refresh_usage_rollup,
    rejected_usage_table,
)
from tracemill.sources.logs import Trace
from tracemill.sources.schemas import TASK_EVENTS, TASK_USAGE
from tracemill.vocabulary import DAY, HOUR, TASK_KEY


def make_usage_row(start: int, **overrides) -> dict:
    return {
        "job_id": 1,
        "task_index": 0,
        "machine_id": 1,
        "start_time": start,
        "end_time": start + 5,
        **overrides,
    }


def test_partition_overwrite_preserves_other_days(spark, tmp_path):
    output = str(tmp_path / "out")
    duplicates = [
        make_usage_row(0, max_cpu_usage=0.5, sample_portion=0.1),
        make_usage_row(0, sample_portion=1.0),
    ]
    invalid_rows = [
        make_usage_row(7, machine_id=None),
        make_usage_row(8, end_time=8),
        make_usage_row(0, start_time=None),
    ]
    initial_df = compact_task_usage(
        spark,
        write_log(
            tmp_path / "a",
            TASK_USAGE,
            [*duplicates, *invalid_rows, make_usage_row(DAY)],
        ),
        output,
    )
    assert set(initial_df.columns) == {*TASK_USAGE.columns, "copies", "day_no"}
    first_day_files = [file for file in initial_df.inputFiles() if "day_no=0" in file]

    corrected_dir = write_log(
        tmp_path / "b", TASK_USAGE, [make_usage_row(DAY - 1), make_usage_row(DAY + 9)]
    )
    compacted_df = compact_task_usage(spark, corrected_dir, output, day_no=1)
    actual = compacted_df.select(
        "day_no", "start_time", "copies", "max_cpu_usage", "sample_portion"
    )
    assert_rows_equal(actual, [(0, 0, 2, 0.5, 1.0), (1, DAY + 9, 1, None, None)])
    assert first_day_files and set(first_day_files) < set(compacted_df.inputFiles())
    assert rejected_usage_table(spark, output).read().count() == len(invalid_rows)


def test_partition_overwrite_removes_existing_rows(spark, tmp_path):
    output = str(tmp_path / "out")
    trace_dir = write_log(
        tmp_path / "a",
        TASK_USAGE,
        [make_usage_row(0), make_usage_row(1, job_id=None), make_usage_row(DAY)],
    )
    compact_task_usage(spark, trace_dir, output)
    compacted_df = compact_task_usage(
        spark, write_log(tmp_path / "b", TASK_USAGE, []), output, day_no=0
    )
    assert_rows_equal(compacted_df.select("start_time"), [(DAY,)])
    assert_rows_equal(rejected_usage_table(spark, output).read(), [])


def test_rollup_refresh_is_incremental_and_idempotent(spark, tmp_path):
    trace_dir = write_log(
        tmp_path,
        TASK_USAGE,
        [make_usage_row(0, mean_cpu_usage_rate=0.25), make_usage_row(5 * HOUR)],
    )
    first_delivery = write_shards(
        tmp_path / "first", {"a.csv": ["0,5,1,0,1,0.5", "10,15,1,0,1,0.25", "junk"]}
    )
    second_delivery = write_shards(
        tmp_path / "second",
        {"b.csv": ["10,15,1,0,1,0.125", "20,25,1,0,1,0.75", f"{HOUR},,2,0"]},
    )

    def refresh(delivery):
        return refresh_usage_rollup(
            spark, trace_dir, delivery, str(tmp_path / "out")
        ).drop("peak_disk")

    with stop_before_writing("rollup", after_versions=1):
        refresh(first_delivery)
    assert_rows_equal(
        refresh(first_delivery), [(1, 0, 2, 1, 0.375), (1, 5, 1, 0, None)]
    )
    expected = [(1, 0, 3, 2, 0.5), (1, 5, 1, 0, None), (2, 1, 1, 1, None)]
    assert_rows_equal(refresh(second_delivery), expected)
    assert_rows_equal(refresh(first_delivery), expected)
    last_upsert = spark.read.parquet(str(tmp_path / "out" / "rollup" / "version=3"))
    assert_rows_equal(last_upsert.select("job_id", "hour_no"), [(1, 0)])


def test_sample_contains_exactly_the_rows_of_sampled_tasks(
    spark, messy_trace, tmp_path
):
    counts = sample_trace_by_task(
        spark, messy_trace, str(tmp_path), fraction=0.3
    ).collect()
    assert counts
    for log, column in [(TASK_EVENTS, "event_rows"), (TASK_USAGE, "usage_rows")]:
        counts_by_task = {(row.job_id, row.task_index): row[column] for row in counts}
        full_df, sample_df = Trace(spark, messy_trace).read(log), spark.read.parquet(
            f"{tmp_path}/{log.name}.parquet"
        )
        assert sample_df.schema == full_df.schema
        assert_rows_equal(
            sample_df,
            [
                row
                for row in full_df.collect()
                if (row.job_id, row.task_index) in counts_by_task
            ],
        )
        assert_rows_equal(
            sample_df.groupBy(*TASK_KEY).count(),
            [(*task, count) for task, count in counts_by_task.items() if count],
        )


def test_sampling_rate_is_uniform_across_jobs_and_task_indexes(spark, large_trace):
    sampled_tasks = (
        Trace(spark, large_trace)
        .task_events()
        .filter(is_sampled(0.1, seed=0))
        .select(*TASK_KEY)
        .distinct()
    )
    sample_counts = {
        (row[0], row[1]): row[2]
        for row in sampled_tasks.cube(*TASK_KEY).count().collect()
    }
    sizes_sql = """SELECT job_id, task_index, count(DISTINCT (job_id, task_index)) FROM task_events
               WHERE job_id IS NOT NULL AND task_index IS NOT NULL GROUP BY GROUPING SETS ((), job_id, task_index)"""
    for job_id, task_index, size in fetch_sql_rows(large_trace, sizes_sql):
        assert (
            abs(sample_counts.get((job_id, task_index), 0) - size / 10)
            <= 1.8 * math.sqrt(size) + 3
        )
