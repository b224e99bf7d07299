"""Test connected components, tree roots and co-occurrence links against brute-force results."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.support.compare import assert_rows_equal
from tests.support.tables import frame
from tracemill.operators.coincidence import find_cooccurrence_components
from tracemill.operators.graph import connected_components, find_roots


def reference_connected_components(edges) -> dict[int, int]:
    labels = {node: node for a, b in edges if a != b for node in (a, b)}
    for _ in labels:
        for a, b in edges:
            if a != b:
                labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_connected_components_with_long_paths_stars_and_duplicate_edges(spark):
    shuffled = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(range(-20, 20), range(-19, 21)),
        *zip(shuffled, shuffled[1:]),
        *[(300, leaf) for leaf in range(200, 230)],
        *[(400, 401), (401, 400), (400, 401), (500, 500)],
    ]
    assert_rows_equal(
        connected_components(frame(spark, "a bigint, b bigint", edges)),
        reference_connected_components(edges).items(),
    )


def test_find_roots_with_deep_chain_and_wide_tree(spark):
    parents = (
        {0: None, 140: 101}
        | {node: node - 1 for node in range(1, 70)}
        | dict.fromkeys(range(101, 140), 100)
    )
    expected = [
        *[(n, 0, n) for n in range(1, 70)],
        *[(leaf, 100, 1) for leaf in range(101, 140)],
        (140, 100, 2),
    ]
    assert_rows_equal(
        find_roots(frame(spark, "node bigint, parent bigint", list(parents.items()))),
        expected,
    )


@pytest.mark.parametrize("listing_limit", [4, 64])
def test_cooccurrence_with_large_groups_and_frequent_items(spark, listing_limit):
    rng = random.Random(4)
    large_groups = range(3)
    small_groups = range(3, 40)
    groups_by_item = {
        item: {
            *rng.sample(large_groups, rng.randrange(4)),
            *rng.sample(small_groups, 2),
        }
        for item in range(60)
    }
    groups_by_item |= {item: set(rng.sample(range(40), 25)) for item in [60, 61]}
    groups_by_item |= {70: {50, 51}, 71: {50, 51, 52, 53}, 72: {52, 53}, 73: {50}}
    edges = [
        (a, b)
        for a, b in combinations(groups_by_item, 2)
        if len(groups_by_item[a] & groups_by_item[b]) > 1
    ]
    expected = [
        (item, sum(item in edge for edge in edges), component)
        for item, component in reference_connected_components(edges).items()
    ]

    occurrences = [
        (item, group) for item, groups in groups_by_item.items() for group in groups
    ]
    assert_rows_equal(
        find_cooccurrence_components(
            frame(spark, "item bigint, occasion bigint", occurrences), listing_limit
        ),
        expected,
    )


def test_counts_links_in_clique_too_large_to_enumerate_with_many_subcliques(spark):
    size = 60_000
    occurrences_df = spark.range(size).selectExpr(
        "id AS item", "explode(array(-1L, -2L, id div 3)) AS occasion"
    )
    components_df = find_cooccurrence_components(occurrences_df, listing_limit=2)
    assert_rows_equal(
        components_df.groupBy("link_count", "component").count(), [(size - 1, 0, size)]
    )


def test_link_counts_with_large_randomly_overlapping_groups(spark):
    membership = np.random.default_rng(0).random((4000, 16)) < 0.5
    link_counts = (
        membership.astype(np.float32) @ membership.T.astype(np.float32) > 1
    ).sum(axis=1) - (membership.sum(axis=1) > 1)
    components_df = find_cooccurrence_components(
        frame(spark, "item bigint, occasion bigint", np.argwhere(membership).tolist())
    )
    assert_rows_equal(
        components_df.drop("component"),
        [(item, count) for item, count in enumerate(link_counts.tolist()) if count],
    )
