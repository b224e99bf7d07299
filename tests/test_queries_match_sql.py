"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.parallel import run_selected_cases
from tests.support.settings import FORCE_SKEW_SPLIT_CONF, create_isolated_session
from tracemill.catalog import all_queries, load_query_sql

QUERIES = {
    name: query for name, query in all_queries().items() if load_query_sql(query)
}
SETTINGS = {
    "realistic": {},
    "messy": {},
    "messy_with_hot_keys_split": {
        **FORCE_SKEW_SPLIT_CONF,
        "spark.sql.shuffle.partitions": "3",
    },
    "empty": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark, realistic_trace, messy_trace, empty_trace):
    traces = {"realistic": realistic_trace, "empty": empty_trace}

    def compare(case):
        name, scenario = case
        session = create_isolated_session(spark, SETTINGS[scenario])
        trace_dir = traces.get(scenario, messy_trace)
        assert_matches_sql(
            QUERIES[name](session, trace_dir), trace_dir, load_query_sql(QUERIES[name])
        )

    return run_selected_cases(request, compare)


@pytest.mark.parametrize(
    "case",
    [(name, scenario) for name in QUERIES for scenario in SETTINGS],
    ids="-".join,
)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
