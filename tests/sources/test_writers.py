"""Test result sinks, versioned tables and scratch space."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tests.support.compare import assert_rows_equal
from tests.support.tables import frame
from tracemill.scratch import (
    SCRATCH_DIR_CONFIG_KEY,
    IterationScratch,
    materialize,
    scratch_scope,
    shared_folder,
)
from tracemill.sources.sinks import TABLE_FORMATS, write_result
from tracemill.sources.tables import (
    AppendTable,
    KeyedTable,
    PartitionedTable,
    SnapshotTable,
)
from tracemill.storage import path_exists

SCHEMA = "key int, value string"


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, SCHEMA, values)


@pytest.mark.parametrize("table_format", TABLE_FORMATS)
def test_write_result_round_trips(spark, tmp_path, table_format):
    edge_case_rows = [
        (2**63 - 1, 2e-7, ' a,"b"\n\\ '),
        (None, None, None),
        (0, 0.1 + 0.2, ""),
        (-1, 1e300, "雲"),
    ]
    result_df = frame(spark, "whole bigint, real double, text string", edge_case_rows)
    assert_rows_equal(
        write_result(result_df, str(tmp_path / "out"), table_format), edge_case_rows
    )


@pytest.mark.parametrize("resume", [False, True])
def test_write_result_never_overwrites_existing_files(rows, tmp_path, resume):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException):
        write_result(rows((1, "a")), str(tmp_path), resume=resume)
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_resumed_write_discards_partial_output_and_is_idempotent(rows, tmp_path):
    rows((1, "stale")).write.parquet(
        str(tmp_path / "_temporary" / "0" / "task_202001010000_0001_m_000000")
    )
    assert_rows_equal(
        write_result(rows((2, "whole")), str(tmp_path), resume=True), [(2, "whole")]
    )
    assert_rows_equal(
        write_result(rows((3, "again")), str(tmp_path), resume=True), [(2, "whole")]
    )


def test_commit_is_idempotent_per_version(spark, rows, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.commit(rows((1, "first")), version=0)
    assert_rows_equal(table.commit(rows((1, "replayed")), version=0), [(1, "first")])
    table.commit(rows((2, "second")))
    assert_rows_equal(
        AppendTable(spark, str(tmp_path)).read(), [(1, "first"), (2, "second")]
    )
    assert_rows_equal(table.read(before=1), [(1, "first")])


def test_uncommitted_write_is_invisible_and_can_be_retried(spark, rows, tmp_path):
    writer_without_marker = rows((1, "partial")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(str(tmp_path / "version=0" / "write=changes-1"))
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert not table.exists()
    assert_rows_equal(table.read(), [])
    table.commit(rows((1, "whole")))
    assert_rows_equal(table.read(), [(1, "whole")])


def test_snapshot_table_reads_latest_version(spark, rows, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.commit(rows((1, "old")), version=9)
    table.commit(rows((2, "new")), version=10)
    assert_rows_equal(table.read(), [(2, "new")])


def test_keyed_table_applies_upserts_and_deletes_across_compaction(
    spark, rows, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.commit(rows((None, "old"), (1, "same"), (2, "gone")))
    changes_df = table.changes_between(
        table.read(), rows((None, "new"), (1, "same"), (3, "added"))
    )
    assert_rows_equal(
        table.commit(changes_df), [(None, "new"), (2, None), (3, "added")]
    )
    table.compact()
    table.commit(rows((3, "later")))
    assert_rows_equal(table.read(), [(None, "new"), (1, "same"), (3, "later")])
    assert not any("version=0" in file for file in table.read().inputFiles())
    assert_rows_equal(table.read(before=1), [(None, "old"), (1, "same"), (2, "gone")])


def test_partial_compaction_preserves_tombstones(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for changes_df in [
        rows((1, "gone"), (2, "old")),
        rows((1, None)),
        rows((2, "new")),
    ]:
        table.commit(changes_df)
    table.compact(since=1)
    reloaded_df = KeyedTable(spark, str(tmp_path), ["key"]).read()
    assert_rows_equal(reloaded_df, [(2, "new")])
    assert {file.split("/")[-2] for file in reloaded_df.inputFiles()} == {
        "write=changes-1",
        "write=since1-1",
    }


def test_commit_overwrites_only_affected_partitions(spark, rows, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "key", SCHEMA)
    table.commit(rows((1, "a"), (1, "b"), (2, "c"), (None, "d")))
    table.commit(rows((1, "new")))
    assert_rows_equal(table.read(), [(1, "new"), (2, "c"), (None, "d")])


def test_materialize_writes_to_shared_scratch_dir(spark, rows):
    materialized_df = materialize(rows((1, "a")))
    assert all(
        shared_folder(spark).removeprefix("file://") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark, rows):
    outer_df = materialize(rows((1, "kept")))
    with scratch_scope():
        inner_files = materialize(outer_df).inputFiles()
    assert inner_files and not any(path_exists(spark, file) for file in inner_files)
    assert_rows_equal(outer_df, [(1, "kept")])


def test_iteration_scratch_retains_only_latest_iteration(spark, rows):
    scratch = IterationScratch()
    df = rows((1, "a"))
    files = []
    for _ in range(3):
        with scratch.next():
            df = materialize(df)
        files.append(df.inputFiles()[0])
    assert [path_exists(spark, file) for file in files] == [False, False, True]
    assert_rows_equal(df, [(1, "a")])


def test_cluster_requires_configured_scratch_dir():
    def make_stub_session(master: str, conf: dict):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(
            make_stub_session("yarn", {SCRATCH_DIR_CONFIG_KEY: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert shared_folder(make_stub_session("local[2]", {})).startswith("file://")
    with pytest.raises(RuntimeError, match=SCRATCH_DIR_CONFIG_KEY):
        shared_folder(make_stub_session("yarn", {}))
