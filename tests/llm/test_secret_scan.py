"""Test secret detection rules on hand-written cases and learned formats on unseen examples. All credentials are fake."""

import hashlib
import random
import string

import pytest

from tests.llm.examples import EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import assert_rows_equal
from tests.support.tables import frame
from tracemill.llm.automata import Automaton
from tracemill.llm.secret_scan import (
    SecretFormats,
    find_secrets,
    learn_formats,
    query_secret_spans,
)

HEX = "0123456789abcdef"
UPPERCASE_ALPHANUMERIC = string.ascii_uppercase + string.digits


def generate_fake_secrets(
    prefix: str, alphabet: str, length: int, count: int, seed: int = 0
) -> list[str]:
    rng = random.Random(f"{prefix}{alphabet}{seed}")
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_state_merging_preserves_fixed_prefix_and_collapses_random_suffix():
    automaton = Automaton(
        generate_fake_secrets("AKIA", UPPERCASE_ALPHANUMERIC, 16, 300)
    )
    [unseen] = generate_fake_secrets("AKIA", UPPERCASE_ALPHANUMERIC, 16, 1, seed=1)
    assert automaton.state_count == 5
    assert (
        automaton.log2_likelihood(unseen)
        > automaton.log2_likelihood(unseen.replace("AKIA", "AIKA")) + 20
    )


def test_automaton_recovers_regular_language_probabilities():
    rng = random.Random(0)
    repeat_counts = [
        next(count for count in range(99) if rng.random() < 0.5) for _ in range(4000)
    ]
    automaton = Automaton("ab" * count for count in repeat_counts)
    assert automaton.state_count == 2
    assert [
        automaton.log2_likelihood("ab" * count) for count in range(3)
    ] == pytest.approx([-1, -2, -3], abs=0.1)


def test_formats_distinguish_unseen_credentials_from_words_and_numbers():
    def generate_examples(seed: int) -> dict[str, list[str]]:
        format_specs = {
            "access": ("AKIA", UPPERCASE_ALPHANUMERIC, 16),
            "hex": ("", HEX, 32),
            "plain": ("", "etaoinshrdl", 18),
        }
        return {
            kind: generate_fake_secrets(*spec, 200, seed)
            for kind, spec in format_specs.items()
        }

    formats = SecretFormats(generate_examples(0))
    unseen = generate_examples(1)
    non_secrets = (
        unseen["plain"]
        + generate_fake_secrets("", string.digits, 16, 200)
        + generate_fake_secrets("", string.ascii_uppercase, 20, 200)
    )
    assert (
        min(map(formats.score, unseen["access"] + unseen["hex"]))
        > 10
        > max(map(formats.score, non_secrets))
    )


def test_rules_match_expected_spans(spark, tmp_path):
    cases = {
        "😀 PassWord = 'abc.def'": "assign:2:21",
        "token=short api_key:longer-1": "assign:12:28",
        "secret=token=abcdef": "assign:0:19",
        "secret=token abcdef toKen=abcdef ſecret=abcdef": "",
        f"AKIA{'Z' * 15} AKIA{'Z' * 16}": "access:20:40",
        f"{'a' * 23} X{'b' * 24}": "hex:25:49",
        f'apikey": "{"0f" * 12}"': "assign:0:34,hex:10:34",
        f"{'x ' * 200_000}passwd:hunter2": "assign:400000:400014",
    }
    documents(spark, [*enumerate(cases), *EDGE_CASE_ROWS]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected_spans = [
        *enumerate(cases.values()),
        *[(row[0], "") for row in EDGE_CASE_ROWS],
    ]
    assert_rows_equal(
        query_secret_spans(spark, str(tmp_path)),
        [
            (
                doc_id,
                *map(spans.count, ["assign", "access", "hex"]),
                hashlib.sha256(spans.encode()).hexdigest(),
                spans,
            )
            for doc_id, spans in expected_spans
        ],
    )


def test_learned_formats_detect_secrets_missed_by_rules(spark):
    training_texts = [
        f"{generate_text(1, 9)} {key} and"
        for key in generate_fake_secrets("AKIA", UPPERCASE_ALPHANUMERIC, 16, 60)
        + generate_fake_secrets("", HEX, 40, 60)
    ]
    known_secrets_df = frame(
        spark,
        "kind string, value string",
        [("vendor", key) for key in generate_fake_secrets("vk_live_", HEX, 14, 40)],
    )
    missed_secrets = [
        *generate_fake_secrets("AKIA", UPPERCASE_ALPHANUMERIC, 13, 1, 1),
        *generate_fake_secrets("", HEX, 20, 1, 1),
        *generate_fake_secrets("vk_live_", HEX, 14, 1, 1),
    ]
    non_secrets = [
        "internationalization",
        "4041894974608795",
        "INCOMPREHENSIBILITIES",
        "src/main/resources/app",
    ]
    formats = learn_formats(
        documents(spark, list(enumerate(training_texts))), known_secrets_df
    )
    findings_df = find_secrets(
        documents(
            spark,
            [
                (doc_id, f"é {word}.")
                for doc_id, word in enumerate(missed_secrets + non_secrets)
            ],
        ),
        formats,
    )
    spans = [[span[:3] for span in row.spans] for row in sorted(findings_df.collect())]
    assert spans == [[("format", 2, 2 + len(key))] for key in missed_secrets] + [
        []
    ] * len(non_secrets)
