"""Check each analysis's physical plan for operators that would not scale to a large trace."""

import re

import pytest

from tests.support.parallel import run_selected_cases
from tests.support.plans import physical_plan
from tests.support.settings import SKEW_THRESHOLD_100_CONF, create_isolated_session
from tracemill.catalog import all_queries
from tracemill.session import BROADCAST_ROWS

ANALYSES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__.startswith("tracemill.plans")
}
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_ROWS.name: "0",
}


@pytest.fixture(scope="module")
def results(request, spark, messy_trace):
    session = create_isolated_session(spark, NO_BROADCAST_CONF)
    return run_selected_cases(
        request, lambda name: ANALYSES[name](session, messy_trace)
    )


@pytest.fixture(scope="module")
def split_results(request, spark, messy_trace):
    session = create_isolated_session(
        spark, NO_BROADCAST_CONF | SKEW_THRESHOLD_100_CONF
    )
    return run_selected_cases(
        request, lambda name: ANALYSES[name](session, messy_trace)
    )


@pytest.mark.parametrize("case", ANALYSES)
def test_no_cross_join_unmeasured_broadcast_global_window_or_python_udf(results, case):
    plan = physical_plan(results[case].result())
    assert not re.search("Cartesian|NestedLoop|BroadcastExchange|EvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize("case", ANALYSES)
def test_only_skew_metadata_is_broadcast_when_hot_keys_are_split(split_results, case):
    plan = physical_plan(split_results[case].result())
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
    for columns in re.findall(
        r"BroadcastExchange .*?FileScan parquet \[(.*?)\]", plan, re.DOTALL
    ):
        assert re.search("_cuts|_slice|_ways", columns)


@pytest.mark.parametrize("case", ["top_jobs_by_cpu"])
def test_top_n_applies_partial_limit_before_shuffle(results, case):
    assert re.search(
        "WindowGroupLimit .* Partial", physical_plan(results[case].result())
    )


@pytest.mark.parametrize(
    "case",
    [
        "crash_loops",
        "machine_reliability",
        "usage_coverage_gaps",
        "cpu_usage_spikes",
        "memory_overruns",
    ],
)
def test_operations_on_same_key_share_one_shuffle(results, case):
    assert physical_plan(results[case].result()).count("Exchange ") == 1


@pytest.mark.parametrize("case", ["crash_loops"])
def test_filters_are_pushed_down_to_scan(results, case):
    [pushed_filters] = re.findall(
        "PushedFilters: .*", physical_plan(results[case].result(), "formatted")
    )
    assert all(
        expr in pushed_filters
        for expr in ["IsNotNull(job_id)", "LessThan(event_time", "In(event_type"]
    )
