"""Test the vectorised batch helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.examples import split_words
from tracemill.llm.arrays import IncidenceMatrix, iter_chunk_slices, hash_words


@settings(deadline=None)
@given(st.lists(st.text("aAbÄä\x00\x1c  \t\v\n", max_size=60), min_size=1))
def test_hashes_match_iff_words_match(texts):
    hashes = hash_words(pa.array(["skipped", *texts])[1:])
    assert [len(word_hashes) for word_hashes in hashes] == [
        len(split_words(text)) for text in texts
    ]
    pairs = {
        pair
        for text, word_hashes in zip(texts, hashes)
        for pair in zip(split_words(text), word_hashes.tolist())
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_long_word_hash_is_order_sensitive():
    [[original_hash, swapped_hash]] = hash_words(
        pa.array(["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa"])
    )
    assert original_hash != swapped_hash


def test_chunks_cover_each_text_exactly_once():
    texts = pa.array(["", "x" * 5000, "y", *["z" * 300] * 20])
    assert [
        text for chunk in iter_chunk_slices(texts, 1000) for text in texts[chunk]
    ] == list(texts)


def test_overlap_counts_across_multiple_matrix_blocks():
    rng = np.random.default_rng(0)
    sets = [rng.choice(20_000, size, replace=False) for size in (1, 50, 9000, 12_000)]
    expected = [[len(set(left) & set(right)) for right in sets[1:]] for left in sets]
    assert IncidenceMatrix(sets[1:]).overlaps(sets).tolist() == expected
