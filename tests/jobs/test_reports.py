"""End-to-end tests for the five reports and the trace summary, checked against hand-computed results."""

from decimal import Decimal

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.faults import Stopped, stop_before_writing
from tests.support.golden import write_golden_trace
from tests.support.tables import frame, write_log, write_shards
from tracemill.jobs import reports
from tracemill.jobs.summary import trace_summary
from tracemill.sources.logs import SchemaMismatchError
from tracemill.sources.schemas import MACHINE_EVENTS


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    return write_golden_trace(tmp_path_factory.mktemp("golden"))


def read_report_lines(output_dir, name: str = "report") -> list[str]:
    return [
        line
        for part in sorted((output_dir / name).glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def test_cpu_capacity(spark, golden, tmp_path):
    result = reports.cpu_capacity_report(
        spark, str(golden / "machine_events"), str(tmp_path)
    )
    assert_rows_equal(result.drop("report_line"), [(0.25, 1), (0.5, 3), (1.0, 1)])
    assert_rows_equal(spark.read.parquet(str(tmp_path / "result")), result)
    assert read_report_lines(tmp_path) == [
        "CPU capacity: 0.25, count: 1",
        "CPU capacity: 0.5, count: 3",
        "CPU capacity: 1, count: 1",
    ]


def test_machine_downtime(spark, golden, tmp_path):
    result = reports.machine_downtime_report(
        spark, str(golden / "machine_events"), str(tmp_path), table_format="csv"
    )
    downtime_pct = 100 * 1861 / 25261
    assert_rows_equal(
        result,
        [
            (
                Decimal(23_400_000_000),
                Decimal(1_861_000_000),
                downtime_pct,
                "6h:30m:0s",
                "0h:31m:1s",
            )
        ],
    )
    assert read_report_lines(tmp_path) == [
        "Time running: 6h:30m:0s",
        "Time down: 0h:31m:1s",
        f"Share of machine time spent down: {downtime_pct} %",
    ]


def test_downtime_percentage_is_null_for_zero_elapsed_time(spark, tmp_path):
    shards = write_shards(tmp_path / "in", {"a.csv": ["5,1,0,p,1,1", ",1,1,p,1,1", ""]})
    result = reports.machine_downtime_report(spark, shards, str(tmp_path))
    assert_rows_equal(result, [(Decimal(0), Decimal(0), None, "0h:0m:0s", "0h:0m:0s")])


def test_scheduling_classes(spark, golden, tmp_path):
    jobs_path = str(golden / "job_events")
    tasks_path = str(golden / "task_events")
    result = reports.scheduling_class_report(
        spark, jobs_path, tasks_path, str(tmp_path)
    )
    expected = [(0, 12), (1, 11), (2, 1), (3, 3)]
    assert_rows_equal(result.drop("report_line"), expected)
    assert read_report_lines(tmp_path) == [
        f"scheduling class: {group}, count: {count}" for group, count in expected
    ]


def test_eviction_probability(spark, golden, tmp_path):
    result = reports.eviction_probability_report(
        spark, str(golden / "task_events"), str(tmp_path)
    )
    assert_rows_equal(
        result.drop("report_line"),
        [(0, 2, 1, 2 / 3), (1, 1, 3, 0.25), (2, 1, 0, 1.0), (3, 0, 0, 0.0)],
    )
    assert read_report_lines(tmp_path) == [
        "Scheduling Class 0: 66.67%",
        "Scheduling Class 1: 25.00%",
        "Scheduling Class 2: 100.00%",
        "Scheduling Class 3: 0.00%",
    ]


def test_eviction_report_groups_null_class_and_rounds_half_to_even(spark, tmp_path):
    lines = [
        f"1,,1,{task},1,{event_type}"
        for task in range(32)
        for event_type in (1, 4 if task else 2)
    ]
    reports.eviction_probability_report(
        spark, write_shards(tmp_path / "in", {"a.csv": lines}), str(tmp_path)
    )
    assert read_report_lines(tmp_path) == ["Scheduling Class : 3.12%"]


def test_disk_usage_by_outcome(spark, golden, tmp_path):
    tasks_path = str(golden / "task_events")
    usage_path = str(golden / "task_usage")
    result = reports.disk_usage_by_outcome_report(
        spark, tasks_path, usage_path, str(tmp_path)
    )
    assert_rows_equal(
        result, [(2, 2, 1.25, "1.2500", "125.00%"), (4, 2, 0.125, "0.1250", "12.50%")]
    )
    assert read_report_lines(tmp_path) == [
        "Finished tasks used on average 0.1250 of their requested disk (12.50%)",
        "Evicted tasks used on average 1.2500 of their requested disk (125.00%)",
    ]


def test_rerun_completes_interrupted_report_and_versions_changed_results(
    spark, tmp_path, monkeypatch
):
    def run_report(shards):
        return reports.cpu_capacity_report(
            spark, write_shards(tmp_path / "in", shards), str(tmp_path / "out")
        )

    def inject_failure(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(reports, "finish_writing", inject_failure)
        run_report({"a.csv": ["0,1,0,p,0.5"]})
    run_report({})
    assert read_report_lines(tmp_path / "out") == ["CPU capacity: 0.5, count: 1"]
    assert_rows_equal(
        run_report({"b.csv": ["0,2,0,p,0.5"]}).drop("report_line"), [(0.5, 2)]
    )
    assert read_report_lines(tmp_path / "out", "report-2") == [
        "CPU capacity: 0.5, count: 2"
    ]
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "report",
        "report-2",
        "result",
        "result-2",
    ]


def test_summary_resumes_without_rewriting_completed_results(spark, golden, tmp_path):
    with stop_before_writing("disk"):
        trace_summary(spark, str(golden), str(tmp_path), ["capacity", "disk"])
    mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "capacity").rglob("*")
    }

    summary = trace_summary(spark, str(golden), str(tmp_path), ["capacity", "disk"])
    capacities = [
        ("capacity", 0.25, 1.0),
        ("capacity", 0.5, 3.0),
        ("capacity", 1.0, 1.0),
    ]
    assert_rows_equal(summary, [*capacities, ("disk", 2.0, 1.25), ("disk", 4.0, 0.125)])
    assert mtimes and mtimes == {
        path: path.stat().st_mtime_ns for path in (tmp_path / "capacity").rglob("*")
    }


def test_summary_validates_inputs_before_writing(spark, tmp_path):
    write_log(tmp_path, MACHINE_EVENTS, [])
    frame(spark, "seq bigint", []).write.parquet(str(tmp_path / "task_events.parquet"))
    with pytest.raises(SchemaMismatchError):
        trace_summary(
            spark, str(tmp_path), str(tmp_path / "out"), ["capacity", "eviction"]
        )
    with pytest.raises(ValueError, match="weather"):
        trace_summary(spark, str(tmp_path), str(tmp_path / "out"), ["weather"])
    assert not (tmp_path / "out").exists()
