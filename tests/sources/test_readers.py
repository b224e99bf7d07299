"""Test that shards are read in order, regardless of how Spark splits the input."""

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.golden import MACHINE_LINES
from tests.support.plans import physical_plan
from tests.support.settings import session_settings
from tests.support.tables import frame, write_log, write_shards
from tracemill.jobs.usage_tables import compact_task_usage
from tracemill.sources.layouts import UnknownLayoutError
from tracemill.sources.lines import read_lines, scan_lines, with_arrival_order
from tracemill.sources.logs import (
    SchemaMismatchError,
    validate_log_schema,
    read_log,
    scan_raw_log,
)
from tracemill.sources.schemas import MACHINE_EVENTS, TASK_USAGE

SHARDS = {
    "a 1%.csv": [f"first {n}" for n in range(5)],
    "a+2.csv.gz": [f"zipped {n}" for n in range(300)],
    "b.csv": ["", *[f"large {n}" * (n % 9) for n in range(400)], "x" * 3000, ""],
    "c.csv": [],
    "d.csv": ["last"],
}
NUMBERED_LINES = [
    (name, line_no, line)
    for name, lines in SHARDS.items()
    for line_no, line in enumerate(lines, 1)
]


@pytest.mark.parametrize("split_bytes", [700, 5000, 2**27])
def test_order_and_line_numbers_are_independent_of_split_size(
    spark, tmp_path, split_bytes
):
    shard_dir = write_shards(tmp_path, SHARDS)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, split_conf):
        scanned_rows = (
            scan_lines(spark, shard_dir)
            .orderBy("seq")
            .select("file_name", "raw_line")
            .collect()
        )
        numbered_rows = (
            with_arrival_order(read_lines(spark, shard_dir), after=10)
            .orderBy("seq")
            .collect()
        )
    assert scanned_rows == [(name, line) for name, _, line in NUMBERED_LINES]
    assert numbered_rows == [
        (*line, seq) for seq, line in enumerate(NUMBERED_LINES, 11)
    ]


def test_handles_crlf_and_missing_trailing_newline(spark, tmp_path):
    (tmp_path / "shard.csv").write_bytes(b"one\r\n\r\nthree")
    assert_rows_equal(
        read_lines(spark, str(tmp_path / "*.csv")).drop("file_name"),
        [(1, "one"), (2, ""), (3, "three")],
    )


def test_single_gzip_shard_can_be_repartitioned_and_cached(spark, tmp_path):
    shard_dir = write_shards(tmp_path, {"only.csv.gz": MACHINE_LINES})
    events_df = read_log(spark, shard_dir, MACHINE_EVENTS, min_partitions=5, cache=True)
    assert events_df.is_cached and events_df.rdd.getNumPartitions() == 5
    assert [row.machine_id for row in events_df.orderBy("seq").collect()] == [
        1,
        2,
        3,
        4,
        5,
        2,
        1,
        1,
        2,
        6,
        6,
        1,
    ]
    events_df.unpersist()


def test_plain_parquet_directory_is_not_read_as_text(spark, tmp_path):
    write_log(tmp_path, MACHINE_EVENTS, [{"machine_id": 4}])
    assert_rows_equal(
        read_log(spark, str(tmp_path), MACHINE_EVENTS).select("seq", "machine_id"),
        [(1, 4)],
    )


def test_lines_are_repartitioned_before_parsing(spark, tmp_path):
    shard_dir = write_shards(tmp_path, {"only.csv.gz": MACHINE_LINES})
    plan = physical_plan(
        scan_raw_log(spark, shard_dir, MACHINE_EVENTS, min_partitions=5)
    )
    assert plan.rindex("split(") < plan.index("RoundRobinPartitioning(5)")


@pytest.mark.parametrize("glob", ["day *", "*/*.csv"])
def test_glob_across_directories_numbers_lines_in_path_order(spark, tmp_path, glob):
    write_shards(tmp_path / "all logs" / "day 2", {"a.csv": ["4,1", "5,1"]})
    write_shards(
        tmp_path / "all logs" / "day 1", {"a.csv": ["1,1", "2,1"], "b.csv": ["3,1"]}
    )
    events_df = read_log(spark, f"{tmp_path}/all logs/{glob}", MACHINE_EVENTS)
    assert_rows_equal(
        events_df.select("seq", "event_time"), [(time, time) for time in range(1, 6)]
    )


@pytest.mark.parametrize(
    "folder, partitions", [("", ["event_type", "capacity_cpu"]), ("2011/05", [])]
)
def test_parquet_is_detected_at_any_depth(
    spark, messy_trace, tmp_path, folder, partitions
):
    source_df = read_log(spark, f"{messy_trace}/machine_events.parquet", MACHINE_EVENTS)
    source_df.write.parquet(str(tmp_path / "log" / folder), partitionBy=partitions)
    validate_log_schema(spark, str(tmp_path / "log"), MACHINE_EVENTS)
    assert_rows_equal(read_log(spark, str(tmp_path / "log"), MACHINE_EVENTS), source_df)


def test_table_type_is_detected_on_read(spark, messy_trace, tmp_path):
    usage_path = f"{messy_trace}/task_usage.parquet"
    compacted_df = compact_task_usage(spark, usage_path, str(tmp_path)).select(
        *TASK_USAGE.columns
    )
    compact_task_usage(spark, usage_path, str(tmp_path), day_no=0)
    validate_log_schema(spark, str(tmp_path / "usage"), TASK_USAGE)
    assert_rows_equal(
        read_log(spark, str(tmp_path / "usage"), TASK_USAGE), compacted_df
    )


def test_rejects_unknown_layouts(spark, tmp_path):
    spark.range(1).write.orc(str(tmp_path / "orc"))
    spark.range(1).write.parquet(
        str(tmp_path / "unmarked" / "version=0" / "write=changes-1")
    )
    write_shards(tmp_path / "nested" / "inner", {"a.csv": MACHINE_LINES})
    for name in ["orc", "unmarked", "nested"]:
        with pytest.raises(UnknownLayoutError):
            read_log(spark, str(tmp_path / name), MACHINE_EVENTS)


def test_schema_validation_checks_columns_and_types(spark, tmp_path):
    validate_log_schema(spark, write_log(tmp_path, MACHINE_EVENTS, []), MACHINE_EVENTS)
    mismatched_path = str(tmp_path / "wrong.parquet")
    frame(spark, "seq bigint, event_time string", []).write.parquet(mismatched_path)
    with pytest.raises(
        SchemaMismatchError,
        match="event_time should be bigint but is string; machine_id .* missing",
    ):
        validate_log_schema(spark, mismatched_path, MACHINE_EVENTS)
    with pytest.raises(FileNotFoundError):
        validate_log_schema(spark, str(tmp_path / "nowhere"), MACHINE_EVENTS)
