"""Test encoding against the reference tokenizer, bin plans against known optima, and the packing round trip."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.examples import EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import assert_rows_equal
from tracemill.llm.cutting_plan import add_by_best_fit, plan_bins
from tracemill.llm.packing import (
    assemble_sequences,
    default_tokenizer_path,
    pack_documents,
)
from tracemill.llm.tokenizing import TextEncoder

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "\x85",
    "<|endoftext|>",
    "<",
    "'s",
    "'",
    "é×",
]
EDGE_CASE_FRAGMENTS += ["word", "Word", "12", ".", "中", "😀", "x" * 200]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(default_tokenizer_path())


def assert_same_ids(
    encoder: TextEncoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=25
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert_same_ids(encoder, tokenizer, texts)


def test_encoding_matches_tokenizer_on_realistic_corpus(encoder, tokenizer, data_dir):
    assert_same_ids(
        encoder,
        tokenizer,
        pq.read_table(data_dir / "sf0.001/documents.parquet")["text"].to_pylist(),
    )


def test_encoding_matches_word_bpe_tokenizer():
    path = str(Path(default_tokenizer_path()).with_name("word_bpe_49k.json"))
    assert_same_ids(
        TextEncoder(path), Tokenizer.from_file(path), ["Some  Words, é", ""]
    )


@settings(deadline=None, max_examples=30)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 50, 10**11]), min_size=1, max_size=24))
def test_bin_plan_matches_demand_exactly(counts):
    bins = plan_bins(np.array([0, *counts]), steps=20)
    packed_counts = Counter()
    for configuration, count in bins.items():
        assert 0 < sum(configuration) <= len(counts) and count > 0
        for length in configuration:
            packed_counts[length] += count
    assert [packed_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_bin_plan_is_near_optimal_on_best_fit_worst_case():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 6000, 6000, 6000, 12_000
    assert add_by_best_fit(Counter(), demand.tolist()).total() == 11_000
    assert 9000 <= plan_bins(demand).total() <= 9090


def test_packing_round_trips_every_document(spark, tokenizer):
    rows = [
        *[(i, generate_text(i, i % 47)) for i in range(300)],
        (300, " a" * 63),
        (301, " a" * 64),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack_documents(documents(spark, rows), capacity=64, with_ids=True)
    expected = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        starts = sorted({0, *range(len(ids) - 64, 0, -64)})
        for chunk_index, (start, end) in enumerate(
            zip(starts, [*starts[1:], len(ids)])
        ):
            chunk_tokens = ids[start:end]
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk_tokens),
                    zlib.crc32(np.array(chunk_tokens, "<u4")),
                    chunk_tokens,
                )
            )
    chunks = packed_df.collect()
    sequences = defaultdict(list)
    assert_rows_equal([chunk[:6] for chunk in chunks], expected)

    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == len(sequences[chunk.sequence_id])
        sequences[chunk.sequence_id] += chunk.ids
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= 1.003 * sum(chunk.length for chunk in chunks) / 64
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences
