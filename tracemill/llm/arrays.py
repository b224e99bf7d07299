"""NumPy helpers for executor-side code. Each processes one bounded batch at a time."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_CACHE_FRIENDLY_BYTES = 2**18
_BLOCK_COLUMNS = 4096


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_at_offsets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split ``values`` into views between consecutive offsets."""
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    """Remove consecutive duplicate values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list column with one row per array."""
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), values
    )


def from_list_array(list_array: pa.ListArray) -> list[np.ndarray]:
    """Convert an Arrow list column to one array per row. Null rows become empty arrays and null doubles NaN."""
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return split_at_offsets(
        list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
    )


def iter_chunk_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices that group whole texts into chunks of about ``target_bytes``. An oversized text ends its chunk."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 64)[:-1]
    chunk_starts = np.flatnonzero(np.diff(starts // target_bytes, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most roughly ``target_bytes`` of ``text``."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], target_bytes)
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, substituting the replacement character for invalid UTF-8."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of the text boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return the 64-bit word hashes of each text, after lowercasing A to Z and splitting on ASCII whitespace."""
    return [
        hashes
        for chunk in iter_chunk_slices(texts, _CACHE_FRIENDLY_BYTES)
        for hashes in _hash_words_chunk(texts[chunk])
    ]


def _hash_words_chunk(texts: pa.Array) -> list[np.ndarray]:
    # Pad each text with eight spaces to terminate its last word and allow reading words eight bytes at a time.
    empty = pa.scalar("", texts.type)
    padding = pa.scalar(" " * 8, texts.type)
    data, offsets = text_bytes(
        pc.ascii_lower(pc.binary_join_element_wise(texts, empty, padding))
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T

    block_counts = (ends - starts + 7) >> 3
    block_offsets = lengths_to_offsets(block_counts)
    positions = np.repeat(starts - 8 * block_offsets[:-1], block_counts) + np.arange(
        0, 8 * block_offsets[-1], 8
    )
    bytes_left = (np.repeat(ends, block_counts) - positions).view(np.uint64)
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)[positions] << (
        64 - 8 * np.minimum(bytes_left, 8)
    )
    blocks += bytes_left * GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        blocks ^= blocks >> shift
        blocks *= multiplier
    prefix_sums = np.cumsum(blocks ^ (blocks >> 31))[block_offsets[1:] - 1]
    return split_at_offsets(
        np.diff(prefix_sums, prepend=np.uint64(0)), np.searchsorted(starts, offsets)
    )


class IncidenceMatrix:
    """A binary matrix with one row per integer set, used to compute intersection sizes by matrix multiplication."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(members) for members in sets])
        self._elements, self._columns = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._rows = np.repeat(np.arange(len(sets)), self.sizes)

    def overlaps(self, others: Sequence[np.ndarray]) -> np.ndarray:
        """Return pairwise intersection sizes, with one row per set in ``others`` and one column per stored set."""
        elements = np.concatenate(others)
        columns = np.searchsorted(self._elements, elements).clip(
            max=len(self._elements) - 1
        )
        is_known = self._elements[columns] == elements
        rows = np.repeat(np.arange(len(others)), [len(members) for members in others])[
            is_known
        ]
        columns = columns[is_known]

        counts = np.zeros((len(others), len(self.sizes)))
        for start in range(0, len(self._elements), _BLOCK_COLUMNS):
            other_block = self._slab(len(others), rows, columns, start)
            counts += (
                other_block
                @ self._slab(len(self.sizes), self._rows, self._columns, start).T
            )
        return counts

    def _slab(
        self, num_rows: int, rows: np.ndarray, columns: np.ndarray, start: int
    ) -> np.ndarray:
        block = np.zeros(
            (num_rows, min(_BLOCK_COLUMNS, len(self._elements) - start)), np.float32
        )
        in_block = (columns >= start) & (columns < start + _BLOCK_COLUMNS)
        block[rows[in_block], columns[in_block] - start] = 1
        return block
