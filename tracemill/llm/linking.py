"""Record linkage for similar rows that share blocking keys, without materializing row pairs.

1. Rows are deduplicated by digest. Each distinct digest becomes one item.
2. Each item is assigned to the block (``family``) of its most frequent key, which groups near-duplicates together.
3. The key join runs on blocks rather than items. Each block is hash-partitioned into cells of bounded size.
4. Each pair of cells from two joined blocks is a tile. One task verifies a tile with matrix products and emits
   one row per linked item. A pair of items appears in at most one tile, so link counts can be summed across tiles.

When a block exceeds one cell, the members closest to its centre form a core. Core members are known to be linked
and skip pairwise comparison, so the cost of a large group of near-duplicates is linear in its size.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tracemill.llm.arrays import from_list_array, lengths_to_offsets
from tracemill.operators.graph import connected_components
from tracemill.operators.keyed import union_by_name
from tracemill.operators.skew import skew_aware_join, salted_join
from tracemill.scratch import materialize, materialize_and_measure

_MAX_CELL_ITEMS = 256
_MAX_CELL_FEATURES = 2**18
_TILE_BATCH_SIZE = 512
_PAYLOAD_COLUMNS = ["needed", "keys", "features"]


class Cell(NamedTuple):
    """One partition of a block: item ids, the row count of each item and its ``link_rows`` payload columns."""

    items: np.ndarray
    copies: np.ndarray
    needed: np.ndarray
    keys: list[np.ndarray]
    features: list[np.ndarray]


def link_rows(
    rows: DataFrame,
    find_links: Callable[[Cell, Cell], np.ndarray],
    is_core: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add each row's link count, ``n_links``, and the minimum name in its connected component, ``first``.

    ``rows`` must have a sortable ``name``, a ``digest`` (equal for duplicates, null to exclude the row from
    linking), a ``features`` array, distinct blocking ``keys``, and ``needed``, the minimum number of shared keys
    for a candidate pair (the smaller of the two rows' values applies). Other columns are passed through.

    ``find_links`` returns the boolean link matrix between two cells. ``is_core`` takes the features of a member
    and a centre, and checks whether they are similar enough that all such members count as linked to each other.
    """
    rows = materialize(rows)
    linkable_df = rows.filter("digest IS NOT NULL")
    digest = col("digest")
    items_df = materialize(
        linkable_df.groupBy(digest)
        .agg(
            F.min("name").alias("name"),
            count("*").alias("copies"),
            *[first(c).alias(c) for c in _PAYLOAD_COLUMNS],
        )
        .withColumn("item", monotonically_increasing_id())
    )
    members_df = _assign_cells(items_df, is_core)
    verified_df = _build_tiles(members_df, items_df).mapInArrow(
        partial(_verify_candidates, find_links), "item long, root long, links long"
    )
    core_links_df = members_df.filter("family < 0").selectExpr(
        "item", "centre AS root", "family_copies - copies AS links"
    )
    links_df = materialize(verified_df.union(core_links_df))

    item_attrs_df = union_by_name(
        items_df.select("item", digest, "name", (col("copies") - 1).alias("links")),
        links_df.drop("root"),
        connected_components(links_df.drop("links")).withColumnRenamed("node", "item"),
    )
    components_df = materialize(
        item_attrs_df.groupBy("item").agg(
            F.max(digest).alias("digest"),
            F.max("name").alias("name"),
            F.sum("links").alias("n_links"),
            coalesce(F.max("component"), "item").alias("component"),
        )
    )
    linked_df = components_df.filter("n_links > 0")
    min_names_df = linked_df.groupBy("component").agg(F.min("name").alias("first"))
    link_stats_df = skew_aware_join(
        linked_df, min_names_df, ["component"], like=linked_df
    ).select(digest, "n_links", "first")
    linkable_df = linkable_df.drop(*_PAYLOAD_COLUMNS)
    result_df = union_by_name(
        skew_aware_join(
            linkable_df, link_stats_df, ["digest"], "left", like=linkable_df
        ),
        rows.filter(digest.isNull()),
    )
    unlinked_defaults = {
        "n_links": coalesce("n_links", lit(0)),
        "first": coalesce("first", "name"),
    }
    return result_df.withColumns(unlinked_defaults).drop("digest", *_PAYLOAD_COLUMNS)


def _assign_cells(
    items_df: DataFrame, is_core: Callable[[Column, Column], Column]
) -> DataFrame:
    """Assign each item with a shared key to a block (``family``) and to one ``cell`` of the block's ``cells``.

    Only shared ``keys`` are retained. Blocks use an item id as their id, and cores use the negative ``-1 - centre``.
    """
    weight = least(
        greatest(size("features") / _MAX_CELL_FEATURES, lit(1 / _MAX_CELL_ITEMS)),
        lit(0.5),
    )
    postings_df = items_df.select(
        "item", "copies", "needed", weight.alias("weight"), explode("keys").alias("key")
    )
    shared_keys_df = (
        postings_df.groupBy("key")
        .agg(count("*").alias("crowd"), F.min("item").alias("leader"))
        .filter("crowd > 1")
    )
    members_df = materialize(
        salted_join(postings_df, shared_keys_df, ["key"])
        .groupBy("item", "copies", "needed", "weight")
        .agg(
            F.max(struct("crowd", "leader"))["leader"].alias("family"),
            collect_list("key").alias("keys"),
        )
    )
    blocks_df, max_stats = _measure_families(members_df)
    if max_stats["cells"] > 1:
        features_df = items_df.select("item", "features")
        centres_df = blocks_df.filter("cells > 1").join(
            features_df.toDF("centre", "centre_features"), "centre"
        )
        core_candidates_df = skew_aware_join(
            members_df,
            centres_df.select("family", "centre", "centre_features"),
            ["family"],
            like=members_df,
        )
        cores_df = core_candidates_df.join(features_df, "item").filter(
            is_core(col("features"), col("centre_features"))
        )
        with_core_df = members_df.join(
            cores_df.select("item", (-1 - col("centre")).alias("core")), "item", "left"
        )
        members_df = materialize(
            with_core_df.withColumn("family", coalesce("core", "family")).drop("core")
        )
        blocks_df, _ = _measure_families(members_df)
    with_stats_df = skew_aware_join(members_df, blocks_df, ["family"], like=members_df)
    return with_stats_df.withColumn("cell", pmod(xxhash64("item"), "cells"))


def _measure_families(members_df: DataFrame) -> tuple[DataFrame, dict]:
    blocks_df = members_df.groupBy("family").agg(
        ceil(F.sum("weight")).alias("cells"),
        F.min("item").alias("centre"),
        F.sum("copies").alias("family_copies"),
    )
    return materialize_and_measure(blocks_df, cells=coalesce(F.max("cells"), lit(0)))


def _build_tiles(members_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return one row per tile, containing the items of its ``left`` and ``right`` cells."""
    blocks_df = members_df.groupBy("family", "cells").count()
    self_pairs_df = blocks_df.filter("count > 1 AND family >= 0").select(
        "family", "cells", "family", "cells"
    )
    block_keys_df = (
        members_df.withColumn("key", explode("keys"))
        .groupBy("key", "family", "cells")
        .agg(F.min("needed"))
    )
    block_pairs_df = (
        block_keys_df.toDF("key", "family", "cells", "needed")
        .join(block_keys_df.toDF("key", "other", "other_cells", "other_needed"), "key")
        .filter("family < other")
        .groupBy("family", "cells", "other", "other_cells")
        .agg(
            (count("*") >= F.min(least("needed", "other_needed"))).alias("share_enough")
        )
        .filter("share_enough")
        .drop("share_enough")
        .union(self_pairs_df)
    )
    cells_df = materialize(
        members_df.join(items_df.select("item", "features"), "item")
        .groupBy("family", "cell")
        .agg(
            sort_array(collect_list(struct("item", "copies", *_PAYLOAD_COLUMNS))).alias(
                "left"
            )
        )
    )
    min_other_cell = when(col("family") == col("other"), col("cell")).otherwise(0)
    # Shuffle after each explode so that the tiles of a large block are built and verified across many tasks.
    return (
        block_pairs_df.withColumn("cell", explode(sequence(lit(0), col("cells") - 1)))
        .join(cells_df.hint("merge"), ["family", "cell"])
        .withColumn(
            "other_cell", explode(sequence(min_other_cell, col("other_cells") - 1))
        )
        .join(
            cells_df.toDF("other", "other_cell", "right").hint("merge"),
            ["other", "other_cell"],
        )
        .select("left", "right")
    )


def _verify_candidates(
    find_links: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _TILE_BATCH_SIZE):
            tiles = zip(*map(_iter_cells, batch.slice(start, _TILE_BATCH_SIZE).columns))
            summaries = filter(
                None,
                (
                    _summarize_tile_links(find_links(left, right), left, right)
                    for left, right in tiles
                ),
            )
            if columns := [np.concatenate(column) for column in zip(*summaries)]:
                yield pa.record_batch(columns, names=["item", "root", "links"])


def _iter_cells(column: pa.ListArray) -> Iterator[Cell]:
    items, row_counts, min_shared_keys, keys, features = column.flatten().flatten()
    fields = (
        items.to_numpy(),
        row_counts.to_numpy(),
        min_shared_keys.to_numpy(),
        from_list_array(keys),
        from_list_array(features),
    )
    for start, end in pairwise(
        lengths_to_offsets(column.value_lengths().to_numpy()).tolist()
    ):
        yield Cell(*[field[start:end] for field in fields])


def _summarize_tile_links(
    links: np.ndarray, left: Cell, right: Cell
) -> tuple[np.ndarray, ...] | None:
    """Return a tile's linked items, their local component roots and linked row counts, or None if it has no links."""
    on_diagonal = left.items[0] == right.items[0]
    left_idx, right_idx = np.nonzero(np.triu(links, 1) if on_diagonal else links)
    if not len(left_idx):
        return None
    items, first_idx, inverse = np.unique(
        np.append(left.items, right.items), return_index=True, return_inverse=True
    )
    left_idx = inverse[left_idx]
    right_idx = inverse[len(left.items) + right_idx]
    src = np.append(left_idx, right_idx)
    dst = np.append(right_idx, left_idx)
    counts = np.bincount(
        src, np.append(left.copies, right.copies)[first_idx][dst], len(items)
    ).astype(np.int64)
    roots = np.arange(len(items))
    while (roots[left_idx] != roots[right_idx]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return items[counts > 0], items[roots][counts > 0], counts[counts > 0]
