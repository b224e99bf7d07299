"""Tests for the CLI, run against the test Spark session."""

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.golden import write_golden_trace
from tracemill.catalog import all_queries
from tracemill.cli import main


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_queries())
    assert all(description.endswith(".") for _, description in lines)


def test_report_accepts_paths_and_options(spark, tmp_path, capsys):
    trace_dir = write_golden_trace(tmp_path / "trace")
    main(
        [
            "machine-downtime-report",
            str(trace_dir / "machine_events"),
            str(tmp_path / "out"),
            "--unit",
            "ns",
        ]
    )
    assert "0h:0m:23s" in capsys.readouterr().out


def test_list_option_accepts_multiple_values(spark, tmp_path):
    trace_dir = write_golden_trace(tmp_path / "trace")
    options = ["--cache", "--min-partitions", "9", "--analyses", "capacity", "downtime"]
    main(
        [
            "--show",
            "0",
            "trace-summary",
            str(trace_dir),
            str(tmp_path / "out"),
            *options,
        ]
    )
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "capacity",
        "downtime",
    ]


def test_loaded_table_can_be_queried(spark, tmp_path):
    shards_dir = write_golden_trace(tmp_path / "raw") / "machine_events"
    loaded_dir = tmp_path / "loaded"
    main(
        [
            "load-log",
            "machine_events",
            str(shards_dir),
            str(loaded_dir / "machine_events"),
        ]
    )
    main(
        [
            "query",
            "cpu_capacity_distribution",
            str(loaded_dir),
            "--output-path",
            str(tmp_path / "out"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")), [(0.25, 1), (0.5, 3), (1.0, 1)]
    )


def test_stream_prints_results_and_train_prints_metrics(
    spark, messy_trace, tmp_path, capsys
):
    main(
        [
            "stream",
            "eviction_bursts",
            messy_trace,
            str(tmp_path / "bursts"),
            "--files-per-batch",
            "1",
        ]
    )
    assert "first_time" in capsys.readouterr().out
    main(["train", "eviction_risk", messy_trace, str(tmp_path / "model")])
    assert "area_under_roc" in capsys.readouterr().out


def test_unknown_name_lists_valid_choices(capsys):
    with pytest.raises(SystemExit):
        main(["stream", "weather", "in", "out"])
    assert "eviction_bursts" in capsys.readouterr().err
