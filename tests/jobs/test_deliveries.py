"""Tests for load and merge jobs: output correctness and idempotency across reruns and restarts.

The malformed lines are synthetic test data.
"""

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.faults import stop_before_writing
from tests.support.golden import LINES
from tests.support.tables import frame, write_log, write_shards
from tracemill.jobs.loading import (
    DeliveryConflict,
    load_log,
    quarantine_bad_lines,
    shard_manifest,
)
from tracemill.jobs.merging import merge_task_deliveries, upsert_machine_inventory
from tracemill.plans.overview.questions import query_scheduling_class_distribution
from tracemill.sources.schemas import LINES_SCHEMA, LOGS, MACHINE_EVENTS, TASK_EVENTS
from tracemill.sources.tables import AppendTable, KeyedTable


def test_rerun_loads_only_new_shards_and_lines(spark, tmp_path):
    def load(shards):
        df = load_log(
            spark,
            MACHINE_EVENTS,
            write_shards(tmp_path / "in", shards),
            str(tmp_path / "table"),
        )
        return df.orderBy("seq").select("file_name", "line_no", "event_time").collect()

    initial_rows = [
        ("a.csv.gz", 1, 7),
        ("a.csv.gz", 3, 7),
        ("a.csv.gz", 4, None),
        ("b.csv", 1, 1),
    ]
    assert (
        load({"a.csv.gz": ["7,1", "", "7,1", "junk"], "b.csv": ["1,2"]}) == initial_rows
    )
    assert load({}) == initial_rows
    assert load({"b.csv": ["1,2", "2,2"], "c.csv": ["3,2"]}) == [
        *initial_rows,
        ("b.csv", 2, 2),
        ("c.csv", 1, 3),
    ]


def test_load_recovers_from_failure_and_skips_completed_shards(spark, tmp_path):
    def load(shards):
        df = load_log(
            spark,
            MACHINE_EVENTS,
            write_shards(tmp_path / "in", shards),
            str(tmp_path / "table"),
        )
        return df.select("seq", "event_time")

    with stop_before_writing("_shards"):
        load({"a 1.csv.gz": ["7,1"]})
    assert_rows_equal(load({}), [(1, 7)])
    completed_shard = tmp_path / "in" / "a 1.csv.gz"
    completed_shard.write_bytes(b"?" * completed_shard.stat().st_size)
    assert_rows_equal(load({"b%.csv": ["8,1"]}), [(1, 7), (2, 8)])


def test_rejects_duplicate_shard_names_unless_disambiguated_by_glob(spark, tmp_path):
    first_delivery = write_shards(tmp_path / "d1", {"part.csv": ["1,1", "2,1", "3,1"]})
    second_delivery = write_shards(
        tmp_path / "d2", {"part.csv": ["4,1", "5,1", "6,1", "7,1"]}
    )
    load_log(spark, MACHINE_EVENTS, first_delivery, str(tmp_path / "table"))
    with pytest.raises(DeliveryConflict, match="one name"):
        load_log(spark, MACHINE_EVENTS, second_delivery, str(tmp_path / "table"))
    combined_df = load_log(
        spark, MACHINE_EVENTS, f"{tmp_path}/d*", str(tmp_path / "both")
    )
    expected = [
        (f"d{1 + (time > 3)}/part.csv", time - 3 * (time > 3), time, time)
        for time in range(1, 8)
    ]
    assert_rows_equal(
        combined_df.select("file_name", "line_no", "seq", "event_time"), expected
    )


def test_load_replaces_partial_line_and_inserts_late_shard_in_order(spark, tmp_path):
    def load(shards, **options):
        delivery = write_shards(tmp_path / "in", shards)
        df = load_log(
            spark, MACHINE_EVENTS, delivery, str(tmp_path / "table"), **options
        )
        return [row.capacity_cpu for row in df.orderBy("seq").collect()]

    assert load({"b[1].csv": ["1,1,0,p,0.5", "2,2,0,p,0."]}) == [0.5, 0.0]
    with pytest.raises(DeliveryConflict, match="line 2"):
        load({"b[1].csv": ["1,1,0,p,0.5", "2,2,0,p,0.25"]}, append_only=True)
    assert load({}) == [0.5, 0.25]
    assert load({"a.csv": ["0,3,0,p,1"]}) == [1.0, 0.5, 0.25]


def test_archive_load_backfills_gaps_and_rejects_conflicts(spark, tmp_path):
    def load(name, *lines):
        frame(spark, LINES_SCHEMA, [("a.csv", *line) for line in lines]).write.parquet(
            str(tmp_path / name)
        )
        df = load_log(
            spark, MACHINE_EVENTS, str(tmp_path / name), str(tmp_path / "table")
        )
        return [row.event_time for row in df.orderBy("seq").collect()]

    assert load("first", (1, "10"), (3, "30")) == [10, 30]
    assert load("second", (2, "20"), (3, "30")) == [10, 20, 30]
    with pytest.raises(DeliveryConflict, match="a.csv, line 1"):
        load("third", (1, "11"))


def test_validation_reconciles_line_counts_and_writes_readable_trace(spark, tmp_path):
    for log in LOGS:
        write_shards(
            tmp_path / log.lines_name,
            {"0.csv": [",".join(log.columns), ""], "1.csv.gz": LINES[log.name]},
        )
    rejected_df = quarantine_bad_lines(spark, str(tmp_path), str(tmp_path / "out"))

    headers = [(log.lines_name, 1, "bad_number", log.columns[0]) for log in LOGS]
    blanks = [(log.lines_name, 2, "blank", None) for log in LOGS]
    assert_rows_equal(
        rejected_df.select("source_table", "line_no", "reason", "field_name"),
        headers + blanks,
    )
    counts = [(log.lines_name, len(LINES[log.name]), 2) for log in LOGS]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out" / "counts")), counts)
    class_counts = query_scheduling_class_distribution(
        spark, str(tmp_path / "out" / "accepted")
    )
    assert_rows_equal(class_counts, [(0, 12), (1, 11), (2, 1), (3, 3)])

    assert_rows_equal(
        quarantine_bad_lines(spark, str(tmp_path), str(tmp_path / "out")), rejected_df
    )
    write_shards(tmp_path / TASK_EVENTS.lines_name, {"2.csv": ["one more line"]})
    with pytest.raises(FileExistsError, match="other inputs"):
        quarantine_bad_lines(spark, str(tmp_path), str(tmp_path / "out"))


def test_manifest_compares_each_shard_with_all_preceding_shards(spark, tmp_path):
    shards = {
        "a.csv": ["0,é", "50,,x"],
        "b.csv.gz": ["", "-1", str(2**63 - 1)],
        "c.csv": ["49"],
        "d.csv": ["50"],
    }
    for log in LOGS:
        write_shards(tmp_path / log.lines_name, shards if log is TASK_EVENTS else {})
    assert_rows_equal(
        shard_manifest(spark, str(tmp_path), str(tmp_path / "out")).drop(
            "source_table"
        ),
        [
            ("a.csv", 2, 0, 1, 11, 0, 50, False),
            ("b.csv.gz", 3, 1, 0, 24, None, None, False),
            ("c.csv", 1, 0, 0, 3, 49, 49, True),
            ("d.csv", 1, 0, 0, 3, 50, 50, False),
        ],
    )


def test_merge_inserts_new_records_exactly_once_after_failure(spark, tmp_path):
    existing_event = {
        "event_time": 5,
        "job_id": 1,
        "task_index": 0,
        "event_type": 1,
        "resource_req_cpu": 0.5,
    }
    trace_dir = write_log(
        tmp_path,
        TASK_EVENTS,
        [{**existing_event, "seq": 40}, {**existing_event, "seq": 90}],
    )
    duplicate = "5,,1,0,,1,,,,0.50"
    late = "3,,1,0,,0"
    new = "9,,1,1,,0"
    malformed = "9,,1,,,0"
    delivery = write_shards(
        tmp_path / "in", {"a.csv": [new, duplicate, malformed], "b.csv": [late, new]}
    )
    output = str(tmp_path / "out")

    with stop_before_writing("task_events", after_versions=1):
        merge_task_deliveries(spark, trace_dir, delivery, output)
    assert_rows_equal(
        merge_task_deliveries(spark, trace_dir, delivery, output), [(1, 2, 2, 2, 4, 2)]
    )
    assert_rows_equal(
        merge_task_deliveries(spark, trace_dir, delivery, output), [(1, 4, 0, 4, 4, 2)]
    )

    merged_df = (
        AppendTable(spark, f"{output}/task_events").read().select("seq", "event_time")
    )
    assert_rows_equal(merged_df, [(40, 5), (90, 5), (91, 9), (94, 3)])
    assert_rows_equal(
        KeyedTable(spark, f"{output}/quarantine", ["file_name", "line_no"]).read(),
        [("a.csv", 3, malformed)],
    )


def test_upsert_ignores_stale_records(spark, tmp_path):
    machines = [
        {"machine_id": id, "event_time": 10, "event_type": 0, "capacity_cpu": 1.0}
        for id in (1, 2, 3)
    ]
    trace_dir = write_log(tmp_path, MACHINE_EVENTS, machines)
    delivery = write_shards(
        tmp_path / "in",
        {"a.csv": ["9,1,1", "10,2,2,p,0.5", "4,4,0,p,0.25"], "b.csv": ["10,2,1"]},
    )

    def upsert():
        df = upsert_machine_inventory(
            spark, trace_dir, delivery, str(tmp_path / "inventory")
        )
        return (
            df.orderBy("machine_id")
            .select("capacity_cpu", "is_up", "upsert_action")
            .collect()
        )

    with stop_before_writing("inventory", after_versions=1):
        upsert()
    expected = [
        (1.0, True, "kept"),
        (None, False, "updated"),
        (1.0, True, "kept"),
        (0.25, True, "inserted"),
    ]
    assert upsert() == expected
    assert [row[:2] for row in upsert()] == [row[:2] for row in expected]
