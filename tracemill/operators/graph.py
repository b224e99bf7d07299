"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is materialized in the shared scratch directory, which keeps query plans short and limits
recomputation after an executor loss to one iteration. Its output is deleted once the next one completes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
)

from tracemill.functions.columns import named, explode_records
from tracemill.operators.skew import skew_aware_join
from tracemill.scratch import IterationScratch, materialize, materialize_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, after dropping self-loops.

    ``edges`` must have two columns. Uses the large-star/small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): edges are rewired to smaller nodes until
    every component is a star. The number of edges never increases.
    """
    high = col("high")
    low = col("low")
    node = col("node")
    min_node = col("least")
    oriented = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    edges = oriented.filter(high != low)
    small_star = explode_records(
        [{"high": high, "low": min_node}, {"high": low, "low": min_node}]
    )
    scratch = IterationScratch()
    while True:
        with scratch.next():
            edges = materialize(edges.distinct())
            nodes, metrics = materialize_and_measure(
                edges.select(explode(array(high, low)).alias("node"), low)
                .groupBy(node)
                .agg(F.min(low).alias("least"), count("*").alias("degree")),
                off_star=count_if((min_node < node) & (col("degree") > 1)),
            )
            if not metrics["off_star"]:
                return nodes.select(node, min_node.alias("component"))

            large_star = skew_aware_join(
                edges, nodes.select(node.alias("low"), min_node), ["low"], like=edges
            )
            large_star = large_star.select(high, min_node.alias("low"))
            min_neighbors = large_star.groupBy(high).agg(F.min(low).alias("least"))
            edges = (
                skew_aware_join(large_star, min_neighbors, ["high"], like=edges)
                .select(small_star)
                .filter(high != low)
            )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` in a forest that has a non-null ``parent``.

    Uses pointer doubling: each iteration replaces a node's ancestor with that ancestor's farthest known ancestor.
    """
    parent = col("parent")
    is_resolved = col("found")
    scratch = IterationScratch()
    with scratch.next():
        state = materialize(
            edges.filter(parent.isNotNull()).select(
                "node",
                parent.alias("root"),
                lit(1).cast("long").alias("depth"),
                lit(False).alias("found"),
            )
        )
    updates = {
        "root": coalesce("further", "root"),
        "depth": col("depth") + coalesce("further_depth", lit(0)),
        "found": coalesce("further_found", lit(True)),
    }
    while True:
        with scratch.next():
            pending = state.filter(~is_resolved)
            ancestors = state.toDF("root", "further", "further_depth", "further_found")
            updated = skew_aware_join(
                pending, ancestors, ["root"], "left", like=pending
            ).select("node", *named(updates))
            state, metrics = materialize_and_measure(
                updated.union(state.filter(is_resolved)),
                searching=count_if(~is_resolved),
            )
        if not metrics["searching"]:
            return state.drop("found")
