"""Data profiling for the logs: column statistics, late arrivals and duplicates."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tracemill.functions.columns import named, all_not_null
from tracemill.functions.numbers import total
from tracemill.operators.keyed import (
    count_per_key,
    fill_missing_groups,
    create_literal_df,
    max_per_key,
    union_by_name,
)
from tracemill.operators.timeline import RunningMax, Timeline
from tracemill.plans.common import get_dedup_keys, filter_recorded_events
from tracemill.sources.logs import Trace
from tracemill.sources.schemas import EVENT_LOGS, LOGS, LogSchema


def column_profile(logs: Mapping[LogSchema, DataFrame]) -> DataFrame:
    """Compute each column's null count, exact distinct count, and value range or maximum length.

    Each column is read once. Columns of the same type are unpivoted together and tagged with an integer
    index rather than their name, and their values are counted before the shuffle.
    """
    columns, unpivoted_by_type = [], defaultdict(list)
    for log, df in logs.items():
        stack_args_by_type = defaultdict(list)
        for name, sql_type in log.fields.items():
            common_type = "bigint" if sql_type == "int" else sql_type
            stack_args_by_type[common_type].append(
                f"{len(columns)}, cast({name} AS {common_type})"
            )
            columns.append((len(columns), log.name, name))
        for common_type, stack_args in stack_args_by_type.items():
            stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, value)"
            unpivoted_by_type[common_type].append(df.selectExpr(stack_expr))

    profiles = union_by_name(
        *[
            _profile_cells(union_by_name(*dfs), data_type == "string")
            for data_type, dfs in unpivoted_by_type.items()
        ]
    )
    column_lookup = create_literal_df(
        profiles.sparkSession,
        columns,
        "column_no int, table_name string, column_name string",
    )
    return fill_missing_groups(
        column_lookup, profiles, ["row_count", "null_count", "distinct_count"]
    ).drop("column_no")


def _profile_cells(cells: DataFrame, is_string: bool) -> DataFrame:
    value, null_literal = col("value"), lit(None)
    numeric_value, length = (
        (null_literal, F.length(value)) if is_string else (value, null_literal)
    )
    return (
        count_per_key(cells, ["column_no", "value"], "rows")
        .groupBy("column_no")
        .agg(
            F.sum("rows").alias("row_count"),
            total("rows", value.isNull()).alias("null_count"),
            count(value).alias("distinct_count"),
            F.min(numeric_value.cast("double")).alias("min_value"),
            F.max(numeric_value.cast("double")).alias("max_value"),
            F.max(length.cast("int")).alias("max_length"),
        )
    )


def late_and_repeated_events(logs: Mapping[LogSchema, DataFrame]) -> DataFrame:
    """Count duplicate and late records per event log.

    A record is late if it arrived after one with a later event time. Lateness across the whole log
    indicates the required watermark delay. Lateness within one machine, job or task shows how often
    relying on arrival order would give incorrect results.
    """
    keyed_logs = [
        df.select("seq", *named(get_dedup_keys(log))) for log, df in logs.items()
    ]
    events = union_by_name(
        *[df.withColumn("log_no", lit(log_no)) for log_no, df in enumerate(keyed_logs)]
    )
    recorded_events = filter_recorded_events(events)
    entity_keys = ["id", "sub_id", "log_no"]
    metrics = union_by_name(
        count_per_key(events, [*entity_keys, "event_time", "other_columns"], "copies")
        .groupBy("log_no")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
        ),
        _find_late_rows(recorded_events, ["log_no"])
        .groupBy("log_no")
        .agg(count("*").alias("late_rows"), F.max("lateness").alias("max_lateness")),
        count_per_key(
            _find_late_rows(
                recorded_events.filter(all_not_null(*entity_keys)), entity_keys
            ),
            entity_keys,
            "late",
        )
        .groupBy("log_no")
        .agg(
            F.sum("late").alias("entity_late_rows"), count("*").alias("late_entities")
        ),
    )
    log_lookup = create_literal_df(
        events.sparkSession,
        enumerate(log.name for log in logs),
        "log_no int, table_name string",
    )
    return fill_missing_groups(
        log_lookup, max_per_key(metrics, ["log_no"]), metrics.columns
    ).drop("log_no")


def _find_late_rows(events: DataFrame, keys: list[str]) -> DataFrame:
    with_running_max = Timeline(events, keys, ["seq"]).annotate(
        events, newest=RunningMax("event_time")
    )
    late_events = with_running_max.filter(col("newest") > col("event_time"))
    return late_events.withColumn("lateness", col("newest") - col("event_time"))


def query_column_profile(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return the null count, distinct count and range of every column in the four logs."""
    trace = Trace(spark, trace_dir)
    return column_profile({log: trace.read(log) for log in LOGS})


def query_late_and_repeated_events(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return late and duplicate record counts per event log."""
    trace = Trace(spark, trace_dir)
    return late_and_repeated_events({log: trace.read(log) for log in EVENT_LOGS})
