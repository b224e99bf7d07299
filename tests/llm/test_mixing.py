"""Test apportionment against sequential seat allocation, and source mixing against hand-computed results."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.examples import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support.compare import assert_rows_equal
from tests.support.parallel import run_selected_cases
from tests.support.plans import physical_plan
from tests.support.tables import frame
from tracemill.llm.mixing import apportion, mix_sources

# 12,000 words in total. The sources sort as Z, a, b, null, which gives them weights 5, 2, 1, 5.
DOC_COUNTS_BY_SOURCE = {"Z": 10, "a": 250, "b": 100, None: 40}
SOURCES = [
    source for source, count in DOC_COUNTS_BY_SOURCE.items() for _ in range(count)
]
ROWS = [
    (doc_id, generate_text(doc_id, [10, 50][doc_id % 2]), None, source)
    for doc_id, source in enumerate(SOURCES)
]
TARGETS = {"Z": 900, "a": 5000, "b": 2500, None: 3600}

MIXES = {
    "plain": lambda spark: mix_sources(
        documents(spark, ROWS), block_words=20, shards=4
    ),
    "reordered": lambda spark: mix_sources(
        documents(spark, ROWS[::-1]).repartition(3), block_words=20, shards=4
    ),
    "reseeded": lambda spark: mix_sources(
        documents(spark, ROWS), block_words=20, shards=4, seed=1
    ),
    "named": lambda spark: mix_sources(
        documents(spark, ROWS), {"a": 1, "b": 3}, share=0.5, block_words=20
    ),
    "odd": lambda spark: mix_sources(documents(spark, EDGE_CASE_ROWS), block_words=1),
}


@pytest.fixture(scope="module")
def mixes(request, spark):
    def run_case(case: str) -> list:
        mix_df = MIXES[case](spark.newSession())
        assert not any(
            operator in physical_plan(mix_df)
            for operator in ["Python", "Pandas", "Arrow", "Cartesian", "NestedLoop"]
        )
        return mix_df.collect()

    return run_selected_cases(request, run_case)


def count_sampled_words_by_source(mix_rows: list) -> Counter:
    return sum((Counter({row.source: row.taken}) for row in mix_rows), Counter())


def test_apportion_matches_sequential_sainte_lague(spark):
    rng = random.Random(0)
    votes = [
        53_000,
        24_000,
        23_000,
        0,
        500,
        500,
        1500,
        *[rng.randrange(9000) for _ in range(20)],
    ]
    seat_totals = [0, 1, 7, 8, 100, 101, 1000]
    seats = [0] * len(votes)
    expected = []
    for index, total_seats in enumerate(seat_totals):
        while sum(seats) < total_seats:
            seats[
                max(
                    range(len(votes)),
                    key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
                )
            ] += 1
        expected += [(party, index, count) for party, count in enumerate(seats)]
    parties = [(party, float(count), 1000) for party, count in enumerate(votes)]
    assert_rows_equal(
        apportion(
            frame(spark, "party bigint, target double, most_seats bigint", parties),
            seat_totals,
        ),
        expected,
    )


@pytest.mark.parametrize("case", ["plain", "reseeded"])
def test_shortfall_from_small_sources_is_redistributed(mixes, case):
    mix_rows = mixes[case].result()
    assert {row.source: row.target for row in mix_rows} == pytest.approx(TARGETS)
    assert count_sampled_words_by_source(mix_rows) == TARGETS


@pytest.mark.parametrize("case", ["plain"])
def test_every_shard_has_whole_blocks_in_the_target_proportions(mixes, case):
    word_counts = Counter()
    for row in mixes[case].result():
        for span in row.spans:
            word_counts[span.shard, row.source] += span.length
    assert all(
        count % 20 == 0 and abs(count - TARGETS[source] / 4) <= 20
        for (_, source), count in word_counts.items()
    )
    assert [
        sum(word_counts[shard, source] for source in TARGETS) for shard in range(4)
    ] == [3000] * 4


@pytest.mark.parametrize("case", ["plain"])
def test_source_is_exhausted_before_words_are_resampled(mixes, case):
    counts_by_source = {source: set() for source in TARGETS}
    for row in mixes[case].result():
        sample_counts = Counter(
            position
            for span in row.spans
            for position in range(span.start, span.start + span.length)
        )
        assert set(sample_counts) <= set(range(row.size))
        counts_by_source[row.source] |= {
            sample_counts[position] for position in range(row.size)
        }
    assert counts_by_source == {"Z": {3}, "a": {0, 1}, "b": {0, 1}, None: {3}}


@pytest.mark.parametrize("case", ["reordered", "reseeded"])
def test_sample_depends_on_seed_but_not_input_order(spark, mixes, case):
    baseline_rows = (
        mixes["plain"].result() if "plain" in mixes else MIXES["plain"](spark).collect()
    )
    assert (sorted(mixes[case].result()) == sorted(baseline_rows)) == (
        case == "reordered"
    )


@pytest.mark.parametrize("case", ["named"])
def test_applies_weights_by_source_name(mixes, case):
    assert count_sampled_words_by_source(mixes[case].result()) == {"a": 1500, "b": 4500}


@pytest.mark.parametrize("case", ["odd"])
def test_handles_edge_case_rows(mixes, case):
    mix_rows = mixes[case].result()
    assert_rows_equal(
        [(row.doc_id, row.size) for row in mix_rows],
        [(row[0], len(split_words(row[1]))) for row in EDGE_CASE_ROWS],
    )
    assert all(row.taken == 3 * row.size for row in mix_rows if row.source != "books")
    assert sum(row.taken for row in mix_rows) == sum(row.size for row in mix_rows)
