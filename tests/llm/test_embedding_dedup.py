"""Test embedding deduplication with spherical-cap filters against a brute-force pairwise comparison."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.examples import brute_force_components, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tests.support.parallel import run_selected_cases
from tracemill.llm.embedding_dedup import ProductCode, embedding_groups

EDGE_CASE_VECTORS = [
    *[
        (1, None),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [0.0, 0.0]),
        (5, [1.0, None]),
        (6, [1.0, math.nan]),
    ],
    *[
        (7, [1.0, math.inf]),
        (8, [1.0, math.inf]),
        (9, [1.0, 0.0, 0.0]),
        (10, [-1.0, 0.0]),
        (None, [0.0, 1.0]),
    ],
    *[
        (11, [1.0, 0.0]),
        (11, [1.0, 0.0]),
        (12, [1e300, 1e299]),
        (13, [1e-300, 0.0]),
        (None, [3.0, 0.1]),
    ],
]


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def pairs_around_the_threshold() -> np.ndarray:
    rng = np.random.default_rng(1)
    anchors = normalize_vectors(rng.standard_normal((1000, 64)))
    return np.concatenate(
        [
            anchors,
            random_vectors_at_cosine(anchors, np.resize([0.9001, 0.8999], 1000), rng),
        ]
    )


def flood() -> np.ndarray:
    """Generate skewed vectors: a third form one cluster, whose first half is very close to its centre."""
    rng = np.random.default_rng(2)
    background = normalize_vectors(rng.standard_normal((1400, 100)))
    cosines = np.concatenate([np.full(350, 0.995), rng.uniform(0.92, 0.98, 350)])
    return np.concatenate(
        [
            random_vectors_at_cosine(background[[0] * 700], cosines, rng),
            background,
            background[:5],
        ]
    )


VECTORS = {"threshold": pairs_around_the_threshold, "flood": flood}


@pytest.fixture(scope="module")
def results(request, spark):
    def run_case(case: str) -> list:
        ids, vectors = zip(
            *(
                EDGE_CASE_VECTORS
                if case == "odd"
                else enumerate(VECTORS[case]().tolist())
            )
        )
        df = spark.newSession().createDataFrame(
            pa.table({"vec_id": ids, "embedding": vectors})
        )
        return embedding_groups(with_conflicting_columns(df)).collect()

    return run_selected_cases(request, run_case)


@pytest.mark.parametrize("case", VECTORS)
def test_high_recall_with_no_false_positives(results, case):
    vectors = VECTORS[case]()
    actual = sorted(results[case].result())
    edges = zip(*np.nonzero(np.triu(vectors @ vectors.T >= 0.9, 1)))
    degrees, component_ids = np.array(
        brute_force_components(range(len(vectors)), edges)
    ).T
    assert [row.vec_id for row in actual] == list(range(len(vectors)))
    assert all(row.n_links <= degree for row, degree in zip(actual, degrees))
    assert sum(row.n_links for row in actual) >= 0.99 * degrees.sum() > 0
    assert np.mean([row.component_id for row in actual] == component_ids) >= 0.99
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


@pytest.mark.parametrize("case", ["odd"])
def test_edge_case_vectors(results, case):
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(1, 11), None]]
    assert_rows_equal(
        results[case].result(),
        singletons
        + [(vec_id, 4, 11, vec_id == 11) for vec_id in [11, 11, 12, 13, None]],
    )


@pytest.mark.parametrize("filters", [10_000, 70_000])
def test_decode_returns_exactly_the_filters_above_threshold(filters):
    code = ProductCode(40, filters, seed=3)
    vectors = normalize_vectors(np.random.default_rng(0).standard_normal((100, 40)))
    codebooks = [
        codewords.T @ np.eye(40)[block]
        for block, codewords in zip(code.blocks, code.codewords)
    ]
    directions = reduce(
        lambda acc, codebook: (acc[:, None] + codebook).reshape(-1, 40), codebooks
    )
    expected = list(zip(*np.nonzero(vectors @ directions.T >= code.level)))
    assert sorted(zip(*code.decode(vectors))) == expected
    assert 100 < len(expected) < 400
