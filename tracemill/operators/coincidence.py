"""Connected components of items that co-occur on at least two occasions.

Enumerating item pairs per occasion is quadratic in the occasion's size, and enumerating occasion pairs
per item is quadratic in the item's frequency. Following Chiba and Nishizeki, "Arboricity and Subgraph
Listing Algorithms" (1985), each item-occasion edge is expanded only on its lower-degree side.
Items that share the same two occasions then form a clique, which is stored as a list of members.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    array_size,
    col,
    collect_list,
    explode,
    lit,
    size,
    sort_array,
    struct,
)

from tracemill.functions.columns import explode_records
from tracemill.functions.numbers import integer_divide
from tracemill.operators.graph import connected_components
from tracemill.operators.keyed import count_per_key, union_by_name, sum_per_key
from tracemill.operators.skew import skew_aware_join, filter_by_matching_keys
from tracemill.operators.timeline import KeyAggregate, RowNumber, annotate
from tracemill.scratch import materialize, materialize_and_measure
from tracemill.session import get_shuffle_partitions

_CLASSES_PER_BLOCK = 512
_OCCASION_BATCH_SIZE = 4096


def find_cooccurrence_components(
    occurrences: DataFrame, listing_limit: int = 64
) -> DataFrame:
    """Return the ``link_count`` and ``component`` (smallest connected item) of each linked ``item``.

    ``occurrences`` must have distinct (``item``, ``occasion``) rows. Neighbors are enumerated only for
    cliques of up to ``listing_limit`` members. Larger cliques are counted blockwise, which is also exact.
    """
    one = lit(1)
    occurrences = annotate(
        occurrences, ["occasion"], ["item"], crowd=KeyAggregate(one)
    ).where("crowd > 1")
    occurrences = annotate(
        occurrences, ["item"], ["occasion"], frequency=KeyAggregate(one)
    ).where("frequency > 1")
    occurrences = materialize(occurrences)

    links = _find_frequent_item_links(occurrences)
    members, metrics = materialize_and_measure(
        _find_clique_members(occurrences), largest=F.max("size")
    )
    components = connected_components(links.union(members.select("item", "smallest")))

    neighbors = union_by_name(
        links.select(
            explode_records(
                [
                    {"item": "item", "partner": "partner"},
                    {"item": "partner", "partner": "item"},
                ]
            )
        ),
        _list_neighbors(members.where(col("size") <= listing_limit)),
    ).distinct()
    if (metrics["largest"] or 0) <= listing_limit:
        link_counts = count_per_key(neighbors, ["item"], "link_count")
    else:
        large_cliques = members.where(col("size") > listing_limit)
        hot_keys = large_cliques.select(
            explode(array("clique.occasion", "clique.other")).alias("occasion")
        )
        link_counts = _count_neighbors_with_hot_keys(
            neighbors, filter_by_matching_keys(occurrences, hot_keys, ["occasion"])
        )
    return link_counts.join(components.withColumnRenamed("node", "item"), "item")


def _find_frequent_item_links(occurrences: DataFrame) -> DataFrame:
    """Find links from an item to a less frequent partner, breaking frequency ties by item.

    The pair must share at least two occasions whose size (``crowd``) is below the item's frequency.
    """
    anchors = occurrences.where("frequency > crowd").select(
        "occasion", "item", "frequency"
    )
    candidates = occurrences.selectExpr(
        "occasion", "item AS partner", "frequency AS partner_frequency"
    )
    pairs = skew_aware_join(candidates, anchors, ["occasion"], like=candidates)
    pairs = pairs.where(
        "partner_frequency < frequency OR (partner_frequency = frequency AND partner < item)"
    )
    return (
        count_per_key(pairs, ["item", "partner"], "shared")
        .where("shared > 1")
        .drop("shared")
    )


def _find_clique_members(occurrences: DataFrame) -> DataFrame:
    """Return the remaining links as members of each ``clique`` (an occasion pair), with its size and smallest item."""
    anchors = occurrences.where("crowd >= frequency").select(
        "item", "occasion", "crowd"
    )
    candidates = occurrences.selectExpr(
        "item", "occasion AS other", "crowd AS other_crowd"
    )
    members = (
        skew_aware_join(candidates, anchors, ["item"], like=candidates)
        .where("other_crowd < crowd OR (other_crowd = crowd AND other < occasion)")
        .select(struct("occasion", "other").alias("clique"), "item")
    )
    annotated = annotate(
        members,
        ["clique"],
        ["item"],
        size=KeyAggregate(lit(1)),
        smallest=KeyAggregate("item", F.min),
    )
    return annotated.where("size > 1")


def _list_neighbors(small_cliques: DataFrame) -> DataFrame:
    return (
        small_cliques.groupBy("clique")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items")
        .distinct()
        .select("items", explode("items").alias("item"))
        .select("item", explode(array_remove("items", col("item"))).alias("partner"))
    )


def _count_neighbors_with_hot_keys(
    neighbors: DataFrame, hot_occurrences: DataFrame
) -> DataFrame:
    """Count neighbors that share at least two hot occasions, plus the enumerated neighbors that share fewer."""
    items = hot_occurrences.groupBy("item").agg(
        sort_array(collect_list("occasion")).alias("occasions")
    )
    items = materialize(items.where(size("occasions") > 1))
    enriched = skew_aware_join(neighbors, items, ["item"], "left")
    enriched = skew_aware_join(
        enriched, items.toDF("partner", "partner_occasions"), ["partner"], "left"
    )
    is_hot_pair = array_size(array_intersect("occasions", "partner_occasions")) > 1
    remaining = enriched.where(~is_hot_pair.eqNullSafe(True)).select(
        "item", lit(1).alias("link_count")
    )
    return sum_per_key(
        union_by_name(_count_neighbors_blockwise(items), remaining), ["item"]
    ).where("link_count > 0")


def _count_neighbors_blockwise(items: DataFrame) -> DataFrame:
    """For each ``item``, count the other items that share at least two of its ``occasions``.

    Items with identical occasions form an equivalence class, and the sorted classes are split into blocks.
    For each pair of blocks with occasions in common, a matrix product counts the occasions their classes
    share, so individual item pairs are never materialized as rows.
    """
    classes = annotate(
        count_per_key(items, ["occasions"], "size"),
        [],
        ["occasions"],
        class_no=RowNumber(),
    )
    classes = materialize(
        classes.withColumn("block", integer_divide("class_no", _CLASSES_PER_BLOCK))
    )
    members = collect_list(struct("class_no", "size", "occasions")).alias("members")
    blocks = materialize(classes.groupBy("block").agg(members))
    index = classes.select("block", explode("occasions").alias("occasion")).distinct()
    block_pairs = count_per_key(
        index.join(index.toDF("other", "occasion"), "occasion"),
        ["block", "other"],
        "shared",
    )
    num_partitions = get_shuffle_partitions(items.sparkSession)
    tiles = (
        block_pairs.where("shared > 1")
        .repartition(num_partitions, "block")
        .join(
            blocks.select("block", "members.class_no", "members.occasions").hint(
                "merge"
            ),
            "block",
        )
        .repartition(num_partitions, "other")
        .join(
            blocks.selectExpr(
                "block AS other", "members.size", "members.occasions AS theirs"
            ).hint("merge"),
            "other",
        )
    )

    # Nested functions are serialized by value, so executors do not need this package installed.
    def build_incidence_matrix(occasion_lists, occasions: pd.Index) -> np.ndarray:
        row_idx = np.repeat(
            np.arange(len(occasion_lists)),
            [len(occasion_list) for occasion_list in occasion_lists],
        )
        col_idx = occasions.get_indexer(np.concatenate(occasion_lists))
        matrix = np.zeros((len(occasion_lists), len(occasions)), np.float32)
        matrix[row_idx[col_idx >= 0], col_idx[col_idx >= 0]] = 1
        return matrix

    def count_neighbors(batches):
        for tile in (tile for batch in batches for tile in batch.itertuples()):
            common = pd.Index(
                np.intersect1d(
                    np.concatenate(tile.occasions), np.concatenate(tile.theirs)
                )
            )
            chunks = (
                common[start : start + _OCCASION_BATCH_SIZE]
                for start in range(0, len(common), _OCCASION_BATCH_SIZE)
            )
            shared = sum(
                build_incidence_matrix(tile.occasions, c)
                @ build_incidence_matrix(tile.theirs, c).T
                for c in chunks
            )
            yield pd.DataFrame(
                {"class_no": tile.class_no, "met": (shared > 1) @ tile.size}
            )

    partial_counts = tiles.mapInPandas(count_neighbors, "class_no bigint, met bigint")
    counts = partial_counts.groupBy("class_no").agg(
        (F.sum("met") - 1).alias("link_count")
    )
    return skew_aware_join(
        items, classes.join(counts, "class_no"), ["occasions"], like=items
    ).select("item", "link_count")
