"""Test that streams match batch SQL over the full log after incremental input, a mid-batch failure and restarts."""

from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.support.faults import Stopped
from tests.support.parallel import run_selected_cases
from tests.support.settings import FORCE_SKEW_SPLIT_CONF, create_isolated_session
from tests.support.tables import make_log_table, write_shards
from tracemill.catalog import all_queries, load_query_sql
from tracemill.cli import STREAMS
from tracemill.jobs.loading import load_log
from tracemill.sources.logs import Trace
from tracemill.sources.schemas import LOGS, MACHINE_EVENTS, TASK_EVENTS, TASK_USAGE
from tracemill.sources.tables import AppendTable, BucketedTable
from tracemill.streaming.evictions import EvictionBurstStream, EvictionProbabilityStream
from tracemill.streaming.machines import MachineDowntimeStream
from tracemill.streaming.workload import DiskRatioStream
from tracemill.vocabulary import AFTER_TRACE_END, SECOND

NUM_DELIVERIES = 3
SETTINGS = {
    "whole_keys": {},
    "hot_keys_split": {**FORCE_SKEW_SPLIT_CONF, "spark.sql.shuffle.partitions": "3"},
}


def land_delivery(
    source_dir: str, landing_dir: Path, streamed_logs, delivery_index: int
) -> None:
    """Write a third of each streamed log and of the usage shards. The first delivery includes static logs in full."""
    for log_schema in LOGS:
        arrow_table = pq.read_table(f"{source_dir}/{log_schema.name}.parquet")
        chunk_size = (
            -(-len(arrow_table) // NUM_DELIVERIES)
            if log_schema in streamed_logs
            else len(arrow_table)
        )
        (landing_dir / f"{log_schema.name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table.slice(delivery_index * chunk_size, chunk_size),
            landing_dir / f"{log_schema.name}.parquet" / f"{delivery_index}.parquet",
        )
    lines = fetch_sql_rows(
        source_dir,
        "SELECT file_name, raw_line FROM usage_lines ORDER BY file_name, line_no",
    )
    shards = [
        (name, [line for _, line in shard])
        for name, shard in groupby(lines, lambda row: row[0])
    ]
    write_shards(
        landing_dir / TASK_USAGE.lines_name,
        dict(shards[delivery_index::NUM_DELIVERIES]),
    )


def fail_before_last_commit(job) -> None:
    def failing_commit(*_):
        raise Stopped

    [table for table in vars(job).values() if isinstance(table, AppendTable)][
        -1
    ].commit = failing_commit


@pytest.fixture(scope="module")
def replays(request, spark, messy_trace, tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("streams")

    def replay_stream(case: tuple[str, str]) -> None:
        stream_name, conf_name = case
        case_dir = root_dir / stream_name / conf_name
        job_class = STREAMS[stream_name]
        landing_dir = case_dir / "landing"
        session = create_isolated_session(spark, SETTINGS[conf_name])

        def create_job():
            job = job_class(session, str(case_dir / "output"))
            job.batches_between_compactions = 2
            return job

        land_delivery(messy_trace, landing_dir, job_class.logs, 0)
        create_job().follow(str(landing_dir))

        land_delivery(messy_trace, landing_dir, job_class.logs, 1)
        failing_job = create_job()
        fail_before_last_commit(failing_job)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            failing_job.follow(str(landing_dir))

        land_delivery(messy_trace, landing_dir, job_class.logs, 2)
        result_df = create_job().follow(str(landing_dir))
        assert_matches_sql(
            result_df,
            messy_trace,
            load_query_sql(all_queries()[f"stream_{stream_name}"]),
        )

    return run_selected_cases(request, replay_stream)


@pytest.mark.parametrize(
    "case",
    [(stream_name, conf_name) for stream_name in STREAMS for conf_name in SETTINGS],
    ids="-".join,
)
def test_result_is_unaffected_by_batching_restarts_and_compaction(replays, case):
    replays[case].result()


@pytest.fixture
def feed(tmp_path):
    """Provide a helper that appends rows to a log, processes all available input and returns the job's result."""

    def append_and_process(job, log_schema, *rows):
        for input_schema in job.logs:
            (tmp_path / f"{input_schema.name}.parquet").mkdir(exist_ok=True)
        log_dir = tmp_path / f"{log_schema.name}.parquet"
        pq.write_table(
            make_log_table(log_schema, rows),
            log_dir / f"{len(list(log_dir.iterdir()))}.parquet",
        )
        return job.follow(str(tmp_path))

    return append_and_process


def make_task_event(second: int, event_type: int, **values) -> dict:
    defaults = {"job_id": 1, "task_index": 0, "machine_id": 1, "scheduling_class": 0}
    return {
        **defaults,
        "seq": second,
        "event_time": second * SECOND,
        "event_type": event_type,
        **values,
    }


def test_late_event_retracts_earlier_count(spark, tmp_path, feed):
    job = EvictionProbabilityStream(spark, str(tmp_path / "out"))
    assert_rows_equal(
        feed(job, TASK_EVENTS, make_task_event(1, 1), make_task_event(9, 2)),
        [(0, 1, 0, 1.0)],
    )
    assert_rows_equal(feed(job, TASK_EVENTS, make_task_event(5, 4)), [(0, 0, 1, 0.0)])


def test_history_is_read_only_for_buckets_with_very_late_events(
    spark, tmp_path, feed, monkeypatch
):
    scanned_dirs = []
    original_read_buckets = BucketedTable.read_buckets

    def spy_read_buckets(*args):
        df = original_read_buckets(*args)
        scanned_dirs.extend(Path(file).parent for file in df.inputFiles())
        return df

    monkeypatch.setattr(BucketedTable, "read_buckets", spy_read_buckets)
    job = EvictionProbabilityStream(spark, str(tmp_path / "out"))
    job.batches_between_compactions = 2
    feed(
        job,
        TASK_EVENTS,
        *[
            make_task_event(10 * n, 1 + n % 2, job_id=job_id)
            for job_id in range(5)
            for n in range(11)
        ],
    )
    assert_rows_equal(
        feed(
            job,
            TASK_EVENTS,
            make_task_event(110, 2, job_id=2),
            make_task_event(85, 4, job_id=3),
        ),
        [(0, 25, 1, 25 / 26)],
    )
    assert not scanned_dirs
    assert_rows_equal(
        feed(job, TASK_EVENTS, make_task_event(5, 4)), [(0, 24, 2, 24 / 26)]
    )
    assert [bucket_dir.parent.name for bucket_dir in set(scanned_dirs)] == [
        "write=whole-1"
    ]


@pytest.mark.parametrize("loaded_first", [False, True], ids=["shards", "loaded_table"])
def test_stream_reads_text_shards_and_loaded_tables(spark, tmp_path, loaded_first):
    def append_and_process(shards):
        shard_dir = write_shards(
            tmp_path / ("raw" if loaded_first else "trace") / "machine_events", shards
        )
        if loaded_first:
            load_log(
                spark,
                MACHINE_EVENTS,
                shard_dir,
                str(tmp_path / "trace" / "machine_events"),
            )
        return MachineDowntimeStream(spark, str(tmp_path / "out")).follow(
            str(tmp_path / "trace")
        )

    assert_rows_equal(
        append_and_process({"a.csv.gz": ["0,1,0", "10,1,0", "10,1,1"]}),
        [(1, 10, 0, 10, False)],
    )
    assert_rows_equal(
        append_and_process({"b.csv": ["4,1,1", "10,1,0", "15,1,2"]}),
        [(1, 9, 6, 15, True)],
    )


def test_burst_can_end_at_max_event_time(spark, tmp_path, feed):
    job = EvictionBurstStream(spark, str(tmp_path / "out"))
    max_time = AFTER_TRACE_END - 1
    feed(job, TASK_EVENTS, make_task_event(1, 2, event_time=max_time))
    bursts_df = feed(
        job,
        TASK_EVENTS,
        make_task_event(2, 2, event_time=max_time - 5),
        make_task_event(3, 2, event_time=-(2**63)),
    )
    assert_rows_equal(bursts_df, [(1, max_time - 5, max_time, 2, 1)])


def test_batch_without_evictions_leaves_bursts_unchanged(spark, tmp_path, feed):
    job = EvictionBurstStream(spark, str(tmp_path / "out"))
    feed(job, TASK_EVENTS, make_task_event(0, 2), make_task_event(1, 2))
    assert_rows_equal(
        feed(job, TASK_EVENTS, make_task_event(2, 0)), [(1, 0, SECOND, 2, 1)]
    )


def test_late_eviction_merges_two_bursts(spark, tmp_path, feed):
    job = EvictionBurstStream(spark, str(tmp_path / "out"))
    separate_bursts_df = feed(
        job, TASK_EVENTS, *[make_task_event(second, 2) for second in (0, 299, 599, 600)]
    )
    assert_rows_equal(
        separate_bursts_df,
        [(1, 0, 299 * SECOND, 2, 1), (1, 599 * SECOND, 600 * SECOND, 2, 1)],
    )
    assert_rows_equal(
        feed(job, TASK_EVENTS, make_task_event(400, 2, job_id=2)),
        [(1, 0, 600 * SECOND, 5, 2)],
    )


def test_usage_can_arrive_before_task_ends(spark, tmp_path, feed):
    job = DiskRatioStream(spark, str(tmp_path / "out"))
    assert_rows_equal(
        feed(
            job,
            TASK_USAGE,
            {"job_id": 1, "task_index": 0, "mean_local_disk_space_used": 0.25},
        ),
        [],
    )
    assert_rows_equal(
        feed(job, TASK_EVENTS, make_task_event(9, 4, resource_req_disk=0.5)),
        [(1, 0, 4, 0.5, 0.25, 0.5)],
    )
    feed(job, TASK_EVENTS, make_task_event(10, 4, resource_req_disk=1.0))
    assert_rows_equal(job.cohorts.read().drop("ratio_sum"), [(4, 1, 0.25), (2, 0, 0.0)])
    assert "RocksDB" in (tmp_path / "out" / "checkpoint" / "offsets" / "0").read_text()


def test_rejects_existing_tables_without_checkpoint(spark, tmp_path, feed):
    job = EvictionProbabilityStream(spark, str(tmp_path / "out"))
    job.classes.commit(job.result())
    with pytest.raises(FileExistsError, match="no checkpoint"):
        feed(job, TASK_EVENTS, make_task_event(1, 1))


def test_result_is_readable_while_query_is_active(spark, tmp_path):
    log_dir = tmp_path / "machine_events.parquet"
    log_dir.mkdir()
    pq.write_table(
        make_log_table(MACHINE_EVENTS, [make_task_event(1, 0), make_task_event(3, 1)]),
        log_dir / "0.parquet",
    )
    job = MachineDowntimeStream(spark, str(tmp_path / "out"))
    assert_rows_equal(job.result(), [])
    query = job.start(
        Trace(spark, str(tmp_path)).stream(MACHINE_EVENTS), interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert_rows_equal(job.result(), [(1, 2 * SECOND, 0, 3 * SECOND, False)])
    finally:
        query.stop()
