"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support.compare import assert_rows_equal, fetch_sql_rows
from tracemill.plans.resources import sketches
from tracemill.vocabulary import RESOURCES


@pytest.fixture(params=["large_trace", "messy_trace", "empty_trace"])
def trace_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_values_within_rank_error(spark, trace_dir):
    exact = {
        (resource.name, day_no): values
        for resource in RESOURCES
        for day_no, values in fetch_sql_rows(
            trace_dir,
            f"""SELECT floor(start_time / 8.64e10)::BIGINT AS day_no, list_sort(list({resource.measure}))
                FROM task_usage WHERE start_time IS NOT NULL AND {resource.measure} IS NOT NULL
                GROUP BY ROLLUP (day_no) HAVING count(*) > 0""",
        )
    }
    rows = sketches.query_approx_usage_quantiles(spark, trace_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        values = exact[row.resource, row.day_no]
        assert row.value_count == len(values)
        for name, quantile in sketches.QUANTILES.items():
            count_below = bisect_left(values, row[name])
            count_at_or_below = bisect_right(values, row[name])
            assert count_below < count_at_or_below
            assert count_below <= (quantile + 0.001) * len(values) + 1
            assert count_at_or_below >= (quantile - 0.001) * len(values) - 1


def test_distinct_counts_are_within_five_percent(spark, trace_dir):
    exact = fetch_sql_rows(
        trace_dir,
        """SELECT grain, period_no, count(*), count(DISTINCT job_id || '_' || task_index),
                  count(DISTINCT job_id), count(DISTINCT machine_id)
           FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain,
                        unnest([floor(event_time / 3.6e9), floor(event_time / 8.64e10), 0])::BIGINT AS period_no
                 FROM task_events WHERE event_time < 9223372036854775807)
           GROUP BY ALL ORDER BY ALL""",
    )
    estimated = sorted(sketches.query_approx_active_counts(spark, trace_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05)


def test_distinct_counts_ignore_duplicates_and_row_order(spark):
    def estimate_counts(ids_df):
        events = ids_df.selectExpr(
            "0L AS event_time",
            "id AS job_id",
            "0 AS task_index",
            "id div 3 AS machine_id",
        )
        return sketches.approx_active_counts(events).drop("event_count")

    ascending_df = spark.range(50_000, numPartitions=1)
    descending_df = spark.range(49_999, -1, -1, numPartitions=3)
    assert_rows_equal(
        estimate_counts(descending_df.union(ascending_df)),
        estimate_counts(ascending_df),
    )


def test_reports_all_heavy_hitters_and_excludes_infrequent_jobs(spark, trace_dir):
    exact_counts = fetch_sql_rows(
        trace_dir,
        """SELECT floor(start_time / 3.6e9)::BIGINT AS hour_no, job_id, count(*),
                  sum(count(*)) OVER (PARTITION BY hour_no)
           FROM task_usage WHERE start_time IS NOT NULL AND job_id IS NOT NULL GROUP BY hour_no, job_id""",
    )
    reported = {
        (row.hour_no, row.job_id): row
        for row in sketches.query_approx_heavy_jobs(spark, trace_dir).collect()
    }
    for hour_no, job_id, count, hour_rows in exact_counts:
        if row := reported.pop((hour_no, job_id), None):
            assert row.hour_rows == hour_rows
            assert count >= 0.008 * hour_rows
            assert abs(row.estimated_rows - count) <= 0.002 * hour_rows
        else:
            assert count < 0.01 * hour_rows
    assert not reported


@pytest.mark.parametrize("place", ["id", "199999 - id", "id * 7919 % 200000"])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, place):
    job_id_expr = (
        f"CASE WHEN {place} < 2000 THEN -1 WHEN {place} < 3590 THEN -2 ELSE id END"
    )
    usage = spark.range(200_000).selectExpr(
        "0L AS start_time", f"{job_id_expr} AS job_id"
    )
    [row] = sketches.approx_heavy_jobs(usage).collect()
    assert (row.job_id, row.estimated_rows) == (-1, pytest.approx(2000, abs=400))
