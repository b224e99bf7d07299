"""Per-key aggregations. Map-side partial aggregation reduces hot keys before the shuffle."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    expr,
    from_json,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)
from pyspark.sql.types import StructType

from tracemill.functions.columns import named


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return ``value_cols`` from the first row per key, including nulls, plus any additional aggregates."""
    return _select_row_per_key(min_by, df, keys, order_by, value_cols, aggregates)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return ``value_cols`` from the last row per key, including nulls, plus any additional aggregates."""
    return _select_row_per_key(max_by, df, keys, order_by, value_cols, aggregates)


def _select_row_per_key(
    agg_fn, df, keys, order_by, value_cols, aggregates
) -> DataFrame:
    selected_row = agg_fn(struct(*value_cols), struct(*order_by)).alias("_picked")
    return (
        df.groupBy(*keys)
        .agg(selected_row, *named(aggregates))
        .select(*keys, "_picked.*", *aggregates)
    )


def max_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the per-key maximum of each non-key column independently, ignoring nulls."""
    return _aggregate_per_key("max", df, keys)


def sum_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the per-key sum of each non-key column."""
    return _aggregate_per_key("sum", df, keys)


def _aggregate_per_key(
    function_name: str, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    agg_exprs = [
        expr(f"{function_name}(`{name}`) AS `{name}`")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def count_per_key(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Return the number of rows per key as ``count_col``."""
    return df.groupBy(*keys).agg(count("*").alias(count_col))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by combines several logs with a single shuffle and no join.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    renamed = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{right_key}`" for key, right_key in renamed.items())
    )
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Embed a few constant rows in the query plan, avoiding the Python workers ``createDataFrame`` would start."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    records = from_json(lit(rows_json), f"array<{schema.simpleString()}>")
    return spark.range(1, numPartitions=1).select(inline(records))


def fill_missing_groups(
    groups: DataFrame, metrics: DataFrame, zero_fill_cols: Sequence[str]
) -> DataFrame:
    """Left-join ``metrics`` onto ``groups``. Missing groups get 0 in ``zero_fill_cols`` and null elsewhere."""
    join_keys = [name for name in groups.columns if name in metrics.columns]
    return groups.join(metrics, join_keys, "left").fillna(0, list(zero_fill_cols))
