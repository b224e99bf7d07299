"""Test the GRU language model against a reference implementation and finite differences, and on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.examples import EDGE_CASE_ROWS, documents, split_words
from tests.support.compare import assert_rows_equal
from tests.support.parallel import run_selected_cases
from tracemill.llm.gru import END, Network, NetworkShape
from tracemill.llm.lm_scoring import train_language_model

SHAPE = NetworkShape(hidden=3, classes=2, class_size=3)


@pytest.fixture
def network() -> Network:
    return Network(
        SHAPE, np.random.default_rng(0).normal(0, 0.7, len(Network(SHAPE).weights))
    )


def reference_log_likelihood(network: Network, tokens: list[int]) -> float:
    def log_softmax(logits: np.ndarray) -> np.ndarray:
        return logits - math.log(np.exp(logits).sum())

    state, total = np.zeros(SHAPE.hidden), 0.0
    for prev_token, token in zip([END, *tokens], tokens):
        state = state * (prev_token != END)
        input_proj, hidden_proj = np.split(
            network.input @ network.embedding[prev_token], 3
        ), np.split(network.recurrent @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-2 * (input_proj[gate] + hidden_proj[gate])))
            for gate in (0, 1)
        )
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, index_in_class = divmod(token, SHAPE.class_size)
        total += log_softmax(network.class_output @ [*state, 1])[class_id]
        total += log_softmax(network.token_output[class_id] @ [*state, 1])[
            index_in_class
        ]
    return total


def test_hidden_state_persists_across_windows_and_resets_between_texts(network):
    rng = random.Random(0)
    texts = [
        [*rng.choices([0, 2, 3, 4, 5], k=length), END]
        for length in (5, 0, 9000, 700, 5)
    ]
    actual = network.log_likelihoods(
        np.concatenate(texts), np.array([len(text) for text in texts])
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, text) for text in texts], rel=1e-9
    )


def test_gradient_matches_finite_differences(network):
    sequences = [[3, 0, END, 5, 2, 2], [4, 4, 0, 2, 3, END]]

    def loss(weights: np.ndarray) -> float:
        return -sum(
            reference_log_likelihood(Network(SHAPE, weights), sequence)
            for sequence in sequences
        )

    inputs = np.array([[END, *sequence[:-1]] for sequence in sequences]).T
    gradient, _ = network.gradient(
        inputs, np.array(sequences).T, network.blank_state(2)
    )
    perturbations = 1e-6 * np.eye(len(gradient))
    expected = [
        (loss(network.weights + delta) - loss(network.weights - delta)) / 2e-6
        for delta in perturbations
    ]
    assert gradient == pytest.approx(expected, abs=1e-6)


def generate_predictable_text(seed: int) -> str:
    """Generate text that cycles through a fixed word sequence, with occasional rare words."""
    rng = random.Random(seed)
    words = (
        f"W{(seed + i) % 12}" if rng.random() < 0.95 else f"r{rng.randrange(900)}"
        for i in range(80)
    )
    return " ".join(words)


TRAINING_ROWS = [
    *[(doc_id, generate_predictable_text(doc_id)) for doc_id in range(400)],
    *EDGE_CASE_ROWS[:4],
    *EDGE_CASE_ROWS[5:],
]
HELD_OUT_ROWS = [
    (doc_id, generate_predictable_text(doc_id)) for doc_id in range(1000, 1020)
]
SHUFFLED_ROWS = [
    (doc_id + 1000, " ".join(random.Random(doc_id).sample(text.split(), 80)))
    for doc_id, text in HELD_OUT_ROWS
]
SCORING_ROWS = HELD_OUT_ROWS + SHUFFLED_ROWS + EDGE_CASE_ROWS
# Case name -> (training rows, number of frequent-word counts sent to the Spark tasks).
MODELS = {
    "all_frequent": (TRAINING_ROWS, 10_000),
    "mostly_joined": (TRAINING_ROWS, 40),
    "untrained": ([], 10),
}


@pytest.fixture(scope="module")
def scores(request, spark):
    def run_case(case: str) -> list:
        rows, frequent_words = MODELS[case]
        model = train_language_model(
            documents(spark, rows).coalesce(2),
            NetworkShape(16, 4, 4),
            frequent_words=frequent_words,
        )
        return model.score(documents(spark, SCORING_ROWS)).collect()

    return run_selected_cases(request, run_case)


@pytest.mark.parametrize("case", MODELS)
def test_token_counts_and_unigram_baseline_are_exact(scores, case):
    counts = Counter(
        token for row in MODELS[case][0] for token in [*split_words(row[1]), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = []
    for row in SCORING_ROWS:
        freqs = [counts[token] for token in [*split_words(row[1]), None]]
        expected.append(
            (
                row[0],
                len(freqs),
                sum(map(bool, freqs)),
                sum(math.log10((n + 1) / smoothed_total) for n in freqs),
            )
        )
    assert_rows_equal([row[:4] for row in scores[case].result()], expected)
    assert all(-math.inf < row.score < 0 for row in scores[case].result())


@pytest.mark.parametrize("case", ["all_frequent", "mostly_joined"])
def test_held_out_texts_score_above_baseline_and_shuffled_texts(scores, case):
    rows_by_id = {row.doc_id: row for row in scores[case].result()}
    for doc_id, _ in HELD_OUT_ROWS:
        assert rows_by_id[doc_id].score > 0.75 * rows_by_id[doc_id].base_score
        assert rows_by_id[doc_id].score > rows_by_id[doc_id + 1000].score + 30
