"""Partition documents into size-balanced shards with similar metadata, using the leaves of a k-d tree.

The tree is built one level at a time. Each node is split along its widest dimension at the weighted median of
its documents. Medians are found by iterative histogram refinement for all nodes of a level at once, which avoids
sorting the rows and collects only one row per node.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    crc32,
    explode,
    floor,
    from_json,
    get,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    octet_length,
    when,
    xxhash64,
)

from tracemill.functions.columns import as_column
from tracemill.llm.corpus import doc_id, read_table, text_or_empty, with_offsets
from tracemill.scratch import materialize_and_measure, stored_rows

_HISTOGRAM_BINS = 256
# The sort key along a dimension is (dimension value, text hash, id hash, row number).
_KEY_LENGTH = 4
_DUPLICATE_KEY_PREFIX_LENGTH = 2


@dataclass(frozen=True)
class _MedianBracket:
    """The key range containing a node's weighted median. ``wanted`` of its bytes belong to the left child."""

    axis: int
    low: list[float]
    high: list[float]
    weight: int
    wanted: float

    @property
    def varying_part(self) -> int:
        """The index of the first sort key component that varies within the range."""
        return next(
            (i for i in range(_KEY_LENGTH) if self.low[i] != self.high[i]), _KEY_LENGTH
        )

    @property
    def error(self) -> float:
        """The distance in bytes from the median to the nearer end of the range."""
        return min(self.wanted, self.weight - self.wanted)

    @property
    def bound(self) -> list[float]:
        """The exclusive upper key bound of the left child. Relies on an array sorting after its prefixes."""
        return self.low if self.wanted <= self.weight / 2 else [*self.high, 0.0]


def text_shape_features() -> list[Column]:
    """Return the text's log-scaled byte length, newline count and multi-byte overhead (bytes minus characters)."""
    size = octet_length(text_or_empty())
    newline_count = size - octet_length(F.replace(text_or_empty(), lit("\n")))
    return [
        log1p(count)
        for count in (size, newline_count, size - F.length(text_or_empty()))
    ]


def assign_shards(
    documents: DataFrame,
    shards: int | None = None,
    target_bytes: int = 2**30,
    dimensions: Sequence[Column | str] | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (consecutive from 0 per shard).

    If ``shards`` is omitted, the shard count is derived from ``target_bytes``. A document's size is its
    UTF-8 byte length plus one. ``dimensions`` are numeric metadata on comparable scales and default to
    ``text_shape_features``. The median search stops when the error is within ``tolerance`` times the shard
    size or one document remains; the error never exceeds half the size of the largest document. Duplicate
    texts share a shard unless that would exceed this limit, in which case they are split up so that heavy
    duplication cannot skew the shards.

    Null text is treated as empty, and a null or non-finite dimension as 0. Rows with null ids and duplicate
    rows are assigned normally. With fewer rows than shards, some shards are empty. Empty input returns no rows.
    A text larger than a shard is not split. Extra columns are ignored unless used as dimensions.
    """
    text = text_or_empty()
    values = [
        as_column(dimension).cast("double")
        for dimension in dimensions or text_shape_features()
    ]
    tiebreakers = [xxhash64(text), xxhash64(doc_id()), monotonically_increasing_id()]
    points, stats = materialize_and_measure(
        documents.select(
            doc_id(),
            (octet_length(text).cast("long") + 1).alias("size"),
            crc32(text.cast("binary")).alias("text_crc32"),
            array(
                *[
                    when(F.abs(value) < math.inf, value).otherwise(0.0)
                    for value in values
                ]
            ).alias("point"),
            array(*tiebreakers).cast("array<double>").alias("ties"),
        ),
        size=coalesce(F.sum("size"), lit(1)),
        largest=coalesce(F.max("size"), lit(1)),
    )
    shards = shards or math.ceil(stats["size"] / target_bytes)
    max_error = stats["largest"] / 2
    target_error = min(max_error, tolerance * stats["size"] / shards)

    # Each node is identified by the number of its first shard.
    df, leaf_counts = points.withColumn("shard", lit(0)), {0: shards}
    while leaf_counts := {
        node: count for node, count in leaf_counts.items() if count > 1
    }:
        medians = _find_medians(
            df, _init_brackets(df, leaf_counts, len(values)), target_error, max_error
        )
        left_counts = {node: leaf_counts[node] // 2 for node in medians}
        splits = {
            node: {"axis": m.axis, "bound": m.bound, "step": left_counts[node]}
            for node, m in medians.items()
        }
        df = _with_node(df, splits, "axis int, bound array<double>, step int")
        step = when(col("key") >= col("node.bound"), col("node.step")).otherwise(0)
        # explode() prevents Spark from inlining the tree traversal expression into every downstream filter.
        df = df.select(
            *points.columns, explode(array(col("shard") + step)).alias("shard")
        )
        leaf_counts = left_counts | {
            node + count: leaf_counts[node] - count
            for node, count in left_counts.items()
        }

    df = df.drop("point", "ties")
    indexed_df = with_offsets(
        df, "shard", ["doc_id", "text_crc32"], lit(1), stored_rows(points)
    )
    return indexed_df.withColumnRenamed("offset", "slot")


def _with_node(df: DataFrame, nodes: Mapping[int, dict], node_schema: str) -> DataFrame:
    """Add each row's ``node`` struct (null if absent) and its sort ``key`` along that node's axis."""
    nodes_json = json.dumps(
        [nodes.get(node) for node in range(max(nodes, default=0) + 1)]
    )
    df = df.withColumn(
        "node",
        get(from_json(lit(nodes_json), f"array<struct<{node_schema}>>"), "shard"),
    )
    return df.withColumn("key", array_prepend("ties", get("point", "node.axis")))


def _extent_aggregates(values: Column, length: int) -> list[Column]:
    """Return aggregate expressions for a group's total weight and bounding box."""
    low, high = (
        array(*[agg_func(values[i]) for i in range(length)])
        for agg_func in (F.min, F.max)
    )
    return [F.sum("size").alias("weight"), low.alias("low"), high.alias("high")]


def _init_brackets(
    df: DataFrame, leaf_counts: Mapping[int, int], dimension_count: int
) -> dict[int, _MedianBracket]:
    """Build a bracket for each node in ``leaf_counts`` that spans all its rows along its widest dimension."""

    def build_bracket(box: Row) -> _MedianBracket:
        axis = max(
            range(dimension_count), key=lambda axis: box.high[axis] - box.low[axis]
        )
        low, high = (
            [corner[axis], *corner[dimension_count:]] for corner in (box.low, box.high)
        )
        return _MedianBracket(
            axis,
            low,
            high,
            box.weight,
            box.weight * (leaf_counts[box.shard] // 2) / leaf_counts[box.shard],
        )

    boxes = df.groupBy("shard").agg(
        *_extent_aggregates(concat("point", "ties"), dimension_count + _KEY_LENGTH - 1)
    )
    return {
        box.shard: build_bracket(box)
        for box in boxes.collect()
        if box.shard in leaf_counts
    }


def _find_medians(
    df: DataFrame,
    brackets: dict[int, _MedianBracket],
    target_error: float,
    max_error: float,
) -> dict[int, _MedianBracket]:
    """Narrow each bracket until one of its endpoints is an acceptable split point."""

    def needs_narrowing(bracket: _MedianBracket) -> bool:
        allowed_error = (
            max_error
            if bracket.varying_part >= _DUPLICATE_KEY_PREFIX_LENGTH
            else target_error
        )
        return bracket.varying_part < _KEY_LENGTH and bracket.error > allowed_error

    while unconverged := {
        node: bracket for node, bracket in brackets.items() if needs_narrowing(bracket)
    }:
        brackets = brackets | _narrow_brackets(df, unconverged)
    return brackets


def _narrow_brackets(
    df: DataFrame, brackets: Mapping[int, _MedianBracket]
) -> dict[int, _MedianBracket]:
    """Compute a weighted histogram for each bracket and narrow it to the bin containing the median."""
    records = {
        node: asdict(bracket) | {"part": bracket.varying_part}
        for node, bracket in brackets.items()
    }
    keyed_df = _with_node(
        df,
        records,
        "axis int, part int, low array<double>, high array<double>, wanted double",
    )
    value, low, high = (
        get(name, "node.part") / 2 for name in ("key", "node.low", "node.high")
    )
    bin_number = least(
        floor((value - low) / (high - low) * _HISTOGRAM_BINS), lit(_HISTOGRAM_BINS - 1)
    )
    preceding_weight = F.sum("weight").over(
        Window.partitionBy("shard").orderBy("bin")
    ) - col("weight")
    median_bins = (
        keyed_df.filter(col("key").between(col("node.low"), col("node.high")))
        .groupBy("shard", "node.wanted", bin_number.alias("bin"))
        .agg(*_extent_aggregates(col("key"), _KEY_LENGTH))
        .withColumn("wanted", col("wanted") - preceding_weight)
        .filter("wanted > 0 AND wanted <= weight")
    )
    return {
        row.shard: replace(
            brackets[row.shard],
            low=row.low,
            high=row.high,
            weight=row.weight,
            wanted=row.wanted,
        )
        for row in median_bins.collect()
    }


def query_shard_assignment(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards of roughly equal byte size."""
    assignments = assign_shards(read_table(spark, corpus_dir), shards=16)
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )
