"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.examples import (
    EDGE_CASE_ROWS,
    documents,
    brute_force_components,
    make_skewed_documents,
    generate_text,
    split_words,
)
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.parallel import run_selected_cases
from tests.support.settings import SKEW_THRESHOLD_100_CONF, create_isolated_session
from tracemill.catalog import load_query_sql
from tracemill.llm import jaccard
from tracemill.llm.jaccard import PrefixFilter, jaccard_groups, query_jaccard_groups


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
    return " ".join(words)


def varied_rows() -> list[tuple]:
    """Build near-duplicates around the threshold, a transitive chain, a shared passage, and pairs at and just below 0.9."""
    chain_words = generate_text(2, 400).split()
    texts = [
        apply_random_edits(generate_text(base, 30 + 25 * base), variant, variant % 4)
        for base in range(8)
        for variant in range(8)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 120, 4)]
    texts += [
        f"{generate_text(3, 150)} {generate_text(100 + suffix_len, suffix_len)}"
        for suffix_len in range(0, 40, 2)
    ]
    texts += [
        generate_text(50, 11),
        generate_text(50, 12),
        generate_text(51, 10),
        generate_text(51, 11),
        "one",
        "ONE",
        "one two",
        "two one",
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def flood_rows() -> list[tuple]:
    return [
        (
            i,
            (
                apply_random_edits(generate_text(4, 130), i, i % 3)
                if i % 9
                else generate_text(i, 20)
            ),
        )
        for i in range(1000)
    ]


CASES = {
    "three_words": (varied_rows, 3, 0.9, True, {}),
    "five_words": (varied_rows, 5, 0.8, False, {}),
    "flood": (flood_rows, 3, 0.9, False, SKEW_THRESHOLD_100_CONF),
    "flood_with_link_counts": (flood_rows, 3, 0.9, True, {}),
}


def brute_force_jaccard_groups(
    rows: list[tuple], shingle_size: int, threshold: float
) -> list[tuple]:
    sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(1, len(words) - shingle_size + 1))
            if words
        }
        for words in (split_words(row[1]) for row in rows)
    ]
    sets, threshold_pct = [set(map(hash, shingles)) for shingles in sets], round(
        100 * threshold
    )
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    components = brute_force_components([row[0] for row in rows], edges)
    return [
        (row[0], len(shingles), component_id, degree)
        for row, shingles, (degree, component_id) in zip(rows, sets, components)
    ]


@pytest.fixture(scope="module")
def results(request, spark):
    def run_case(case: str) -> list:
        make_rows, shingle_size, threshold, count_links, conf = CASES[case]
        df = documents(create_isolated_session(spark, conf), make_rows())
        return jaccard_groups(
            df, shingle_size, threshold, count_links=count_links
        ).collect()

    return run_selected_cases(request, run_case)


@pytest.mark.parametrize("case", CASES)
def test_groups_match_brute_force(results, case):
    make_rows, shingle_size, threshold, count_links, _ = CASES[case]
    actual = results[case].result()
    columns = ["doc_id", "n_shingles", "component_id", "n_links"][: 3 + count_links]
    expected = brute_force_jaccard_groups(make_rows(), shingle_size, threshold)
    assert_rows_equal(
        [[row[name] for name in columns] for row in actual],
        [row[: len(columns)] for row in expected],
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)


def test_hot_key_is_split_across_blocks_and_forms_one_component(spark, monkeypatch):
    block_sizes = []
    original_link_rows = jaccard.link_rows

    def link_rows_spy(signatures, *args):
        block_sizes.extend(
            count
            for _, count in signatures.filter("doc_id = 0")
            .groupBy("block")
            .count()
            .collect()
        )
        return original_link_rows(signatures, *args)

    monkeypatch.setattr(jaccard, "link_rows", link_rows_spy)
    actual = jaccard_groups(make_skewed_documents(spark, 900, 30), count_links=True)
    expected = [(i, i, 0) if i % 3 else (0, 0, 299) for i in range(900)]
    assert_rows_equal(actual.select("doc_id", "component_id", "n_links"), expected)
    assert sum(block_sizes) == 300 and max(block_sizes) <= 100


def test_query_matches_reference_sql(spark, data_dir):
    sf_dir = f"{data_dir}/sf0.01"
    assert_matches_sql(
        query_jaccard_groups(spark, sf_dir),
        sf_dir,
        load_query_sql(query_jaccard_groups),
    )


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 59), max_size=8),
    st.sets(st.integers(0, 59), max_size=8),
    st.integers(0, 1000),
)
def test_similar_sets_meet_required_prefix_overlap(left_missing, right_missing, seed):
    prefix_filter = PrefixFilter(3, Fraction(4, 5), 8, 0)
    levels = np.random.default_rng(seed).integers(6, 12, 60)
    levels[list(left_missing ^ right_missing)] *= seed % 2
    left, right = (
        np.array(sorted(set(range(60)) - missing))
        for missing in (left_missing, right_missing)
    )
    (left_required, left_prefix), (right_required, right_prefix) = (
        prefix_filter.choose_prefix(shingles, levels[shingles])
        for shingles in (left, right)
    )
    if 5 * len(set(left) & set(right)) >= 4 * len(set(left) | set(right)):
        assert (
            len(set(left_prefix) & set(right_prefix))
            >= min(left_required, right_required)
            >= 1
        )


def test_prefix_extends_over_rare_shingles_and_stops_before_frequent_ones():
    prefix_filter = PrefixFilter(3, Fraction(9, 10), 8, 0)
    shingles = np.arange(200)

    def get_required_overlap(*level_counts: tuple[int, int]) -> int:
        return prefix_filter.choose_prefix(shingles, np.repeat(*zip(*level_counts)))[0]

    assert get_required_overlap((6, 200)) == 8
    assert get_required_overlap((6, 23), (80, 177)) == 3
    assert get_required_overlap((6, 21), (80, 179)) == 1
    assert get_required_overlap((0, 21), (6, 179)) == 0
