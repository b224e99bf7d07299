"""Encode batches of texts as token ids using a ``tokenizers`` definition file.

Most words in a batch are duplicates. A byte-level BPE tokenizer never merges across the space that starts a word,
so each distinct word is encoded only once. Short Latin-script words, the majority, take a fast path through
tiktoken, which is loaded with the same merges and applies them several times faster. All other words, and all
other tokenizer types, fall back to ``tokenizers``.
"""

import json
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tracemill.llm.arrays import (
    decode_texts,
    lengths_to_offsets,
    concat_ranges,
    split_at_offsets,
    text_bytes,
)

# The split regex used by the byte-level pre-tokenizer.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of whitespace characters, plus the control characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_LATIN_WORD = r"^ [!-~À-ɏ][\t\n\r -~À-ɏ]*$"
_SHORT_WORD_BYTES = 128


class TextEncoder:
    """Encodes text without adding special tokens, truncating or padding. The definition is shipped to tasks with it."""

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._ranks = (
            _build_merge_ranks(config) if _is_plain_byte_level_bpe(config) else None
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return an iterator with one array of token ids per text."""
        if self._ranks is None:
            return iter(self._encode_each(texts))
        data, offsets = text_bytes(texts)
        can_start_word = np.ones(256, bool)
        can_start_word[
            _WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in self._added]
        ] = False
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = can_start_word[data[spaces + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids, starts, counts = self._encode_words(words.dictionary)
        word_indices_by_text = split_at_offsets(
            words.indices.to_numpy(), np.searchsorted(boundaries, offsets)
        )
        return (
            ids[concat_ranges(starts.take(indices), counts.take(indices))]
            for indices in word_indices_by_text
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "merges",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.bincount(
            list(self._ranks.values()), [len(token) for token in self._ranks]
        ).astype(np.int64)

    def _encode_each(self, texts: pa.Array) -> list[np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in decode_texts(texts)
        )
        return [np.array(encoding.ids, np.uint32) for encoding in encodings]

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words, plus each word's start offset and token count."""
        is_short = pc.less(pc.binary_length(words), _SHORT_WORD_BYTES)
        is_fast_path = pc.and_(is_short, pc.match_substring_regex(words, _LATIN_WORD))
        for token in self._added:
            is_fast_path = pc.and_not(is_fast_path, pc.match_substring(words, token))
        data, offsets = text_bytes(words.filter(is_fast_path))
        fast_ids = (
            self._merger.encode_to_numpy(data.tobytes().decode())
            if len(data)
            else np.empty(0, np.uint32)
        )
        fast_counts = np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[fast_ids]), offsets)
        )
        fallback_ids = self._encode_each(words.filter(pc.invert(is_fast_path)))

        counts = np.append(
            fast_counts, np.array([len(ids) for ids in fallback_ids], np.int64)
        )
        is_fast_path = is_fast_path.to_numpy(zero_copy_only=False)
        positions = (
            np.where(
                is_fast_path,
                np.cumsum(is_fast_path),
                len(fast_counts) + np.cumsum(~is_fast_path),
            )
            - 1
        )
        return (
            np.concatenate([fast_ids, *fallback_ids]),
            lengths_to_offsets(counts)[positions],
            counts[positions],
        )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer only splits on the standard regex and applies byte merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in config["added_tokens"]:
        unsupported += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            " " in token["content"],
        ]
    if any(unsupported) or (model["type"], pre_tokenizer.get("type")) != (
        "BPE",
        "ByteLevel",
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _build_merge_ranks(config: dict) -> dict[bytes, int]:
    """Map token bytes to ranks. The file stores printable bytes as is and remaps the rest in order from U+0100."""
    code_points = sorted(map(ord, ByteLevel.alphabet()))
    byte_decoder = dict(
        zip(
            (code for code in code_points if code > 0xFF),
            sorted(set(range(256)) - set(code_points)),
        )
    )
    added = {token["content"] for token in config["added_tokens"]}
    vocabulary = config["model"]["vocab"].items()
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary
        if token not in added
    }
