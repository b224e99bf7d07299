"""An exact Jaccard self-join on word shingles, using adaptive prefix filtering.

Shingles are sorted by ascending document frequency. If two sets must share t shingles, then their first
|set| - t + m shingles have m in common, for any m. A longer prefix produces more postings but requires
more matches, and each document uses the m with the lowest estimated cost. This follows Wang, Li and Feng,
"Can We Beat the Prefix Filtering?" (2012). Only pairs with enough matches are verified on their full sets.

Exploding the corpus to one row per shingle would shuffle many times its size. Instead, documents are
partitioned into blocks. Each block emits packed partial counts per hash bucket, and each bucket aggregates
them and returns a packed array of quantized document frequencies per block.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    isnull,
    lit,
    octet_length,
    pmod,
    size,
    struct,
)

from tracemill.llm.arrays import (
    GOLDEN_GAMMA,
    IncidenceMatrix,
    deduplicate_sorted,
    hash_words,
    lengths_to_offsets,
    split_at_offsets,
    to_list_array,
)
from tracemill.llm.corpus import (
    group_round_robin,
    doc_id,
    read_table,
    row_key,
    row_salt,
    stored_result,
    text_or_empty,
)
from tracemill.llm.linking import Cell, link_rows
from tracemill.session import get_shuffle_partitions

_BLOCK_BYTES = 2**22
_ROW_OVERHEAD_BYTES = 200
# Document frequencies are quantized to one byte on a log scale. Only a frequency of 1 maps to level 0.
_LEVELS_PER_DOUBLING = 6
# Cost of joining one posting, relative to verifying one shingle.
_POSTING_COST = 16

_PARTIAL_COUNTS_SCHEMA = "sender int, bucket int, marks binary, counts binary"
_FREQUENCY_LEVELS_SCHEMA = "sender int, bucket int, levels binary"
_SIGNATURE_SCHEMA = (
    "doc_id long, row_key string, block int, n_shingles long, "
    "digest binary, needed int, keys array<long>, features array<long>"
)


@stored_result
def jaccard_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_matches: int = 8,
    count_links: bool = False,
) -> DataFrame:
    """Group documents into connected components, linking pairs with shingle Jaccard similarity >= ``threshold``.

    Returns one row per input row: ``doc_id``, ``row_key``, ``n_shingles``, the smallest id in its component as
    ``component_id``, and ``kept``, which flags that representative document. ``count_links`` adds
    ``n_links``, the number of other rows linked directly; this is slower on large near-duplicate clusters, as
    more pairs must be verified. Text is tokenized on ASCII whitespace, with A to Z lowercased, and shingles
    are compared by 64-bit hashes. ``max_matches`` caps the prefix matches required per document.

    A text with fewer than ``shingle_words`` words yields one shingle. A null or blank text yields none and is
    never linked. Null ids sort last, and duplicate rows are linked and get the same
    result. Empty input returns no rows.
    """
    texts = documents.select(doc_id(), row_key(), text_or_empty())
    [total_bytes] = texts.agg(F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)).first()
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    num_blocks = num_partitions * math.ceil(
        (total_bytes or 1) / (num_partitions * _BLOCK_BYTES)
    )
    prefix_filter = PrefixFilter(
        shingle_words,
        Fraction(str(threshold)),
        max_matches,
        (num_blocks - 1).bit_length(),
    )

    blocks = texts.withColumn(
        "block", pmod(row_salt("row_key"), lit(num_blocks)).cast("int")
    )
    partial_counts = group_round_robin(blocks, "block").applyInArrow(
        lambda block: prefix_filter.count_in_block(block), _PARTIAL_COUNTS_SCHEMA
    )
    frequency_levels = group_round_robin(partial_counts, "bucket").applyInArrow(
        _aggregate_bucket_counts, _FREQUENCY_LEVELS_SCHEMA
    )
    cogrouped = group_round_robin(blocks, "block").cogroup(
        group_round_robin(frequency_levels, "sender")
    )
    signatures = cogrouped.applyInArrow(
        lambda block, levels: prefix_filter.sign(block, levels), _SIGNATURE_SCHEMA
    )

    # By the triangle inequality, sets within half the maximum Jaccard distance of a center are pairwise linked.
    core_threshold = (
        (1 + prefix_filter.threshold) / 2 if count_links else prefix_filter.threshold
    )

    def is_core(left: Column, right: Column) -> Column:
        overlap = size(array_intersect(left, right)).cast("long")
        return (
            overlap * core_threshold.denominator
            >= (size(left) + size(right) - overlap) * core_threshold.numerator
        )

    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    return link_rows(
        signatures.withColumn("name", sort_key), prefix_filter.find_links, is_core
    ).select(
        "doc_id",
        "row_key",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        (col("first") == col("name")).alias("kept"),
        *(["n_links"] if count_links else []),
    )


@dataclass(frozen=True)
class PrefixFilter:
    """Executor-side steps of the similarity join. Shingles are counted in ``2 ** bucket_bits`` buckets."""

    shingle_words: int
    threshold: Fraction
    max_matches: int
    bucket_bits: int

    def count_in_block(self, block: pa.Table) -> pa.Table:
        """Return the block's sorted distinct shingle fingerprints and their document counts, one row per bucket."""
        fingerprints, counts = np.unique(
            self._marks(self._shingle_sets(block)), return_counts=True
        )
        buckets = deduplicate_sorted(fingerprints >> 32)
        offsets = np.append(
            np.searchsorted(fingerprints, buckets << 32), len(fingerprints)
        )
        return pa.table(
            {
                "sender": pa.repeat(block["block"][0], len(buckets)),
                "bucket": buckets.astype(np.int32),
                "marks": _pack_arrays(fingerprints.astype(np.uint32), offsets),
                "counts": _pack_arrays(counts.astype(np.uint32), offsets),
            }
        )

    def sign(self, block: pa.Table, frequency_levels: pa.Table) -> pa.Table:
        """Build each document's signature: its prefix and shingle set, both empty if no other document can match."""
        shingle_sets = self._shingle_sets(block)
        _, inverse_indices = np.unique(self._marks(shingle_sets), return_inverse=True)
        sizes = [len(shingles) for shingles in shingle_sets]
        levels = split_at_offsets(
            _unpack_arrays(frequency_levels.sort_by("bucket")["levels"], np.uint8)[0][
                inverse_indices
            ],
            lengths_to_offsets(sizes),
        )
        required_matches, prefixes = zip(*map(self.choose_prefix, shingle_sets, levels))
        shingle_sets = [
            shingles if matches else shingles[:0]
            for shingles, matches in zip(shingle_sets, required_matches)
        ]
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "row_key": block["row_key"],
                # Downstream joins are salted by row content, so duplicate rows need a column that differs.
                "block": block["block"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "needed": pa.array(required_matches, pa.int32()),
                "keys": to_list_array(prefixes, np.int64),
                "features": to_list_array(shingle_sets, np.int64),
            }
        )

    def choose_prefix(
        self, shingles: np.ndarray, levels: np.ndarray
    ) -> tuple[int, np.ndarray]:
        """Return the lowest-cost match count for a sorted set, and its prefix shingles shared with other documents.

        A prefix's join cost is its number of postings in other documents. A candidate needs m matches, so there
        are at most postings / m candidates, each costing one pass over the set. A count of 0 means no link is possible.
        """
        min_overlap = -(
            -len(shingles) * self.threshold.numerator // self.threshold.denominator
        )
        max_unmatched = len(shingles) - min_overlap
        num_singletons = len(shingles) - np.count_nonzero(levels)
        if num_singletons > max_unmatched or not min_overlap:
            return 0, shingles[:0]
        rarest_indices = np.argsort(levels, kind="stable")[
            : max_unmatched + min(self.max_matches, min_overlap)
        ]
        postings = np.cumsum(
            np.exp2(levels[rarest_indices] / _LEVELS_PER_DOUBLING) - 1
        )[max_unmatched:]
        costs = postings * (
            _POSTING_COST + len(shingles) / np.arange(1, len(postings) + 1)
        )
        required_matches = int(costs.argmin()) + 1
        return (
            required_matches,
            shingles[rarest_indices[num_singletons : max_unmatched + required_matches]],
        )

    def find_links(self, left: Cell, right: Cell) -> np.ndarray:
        """Return a boolean matrix of the pairs that have enough prefix matches and meet the Jaccard threshold."""
        links = IncidenceMatrix(right.keys).overlaps(left.keys) >= np.minimum.outer(
            left.needed, right.needed
        )
        rows = np.flatnonzero(links.any(axis=1))
        columns = np.flatnonzero(links.any(axis=0))
        if len(rows):
            left_sets = [left.features[row] for row in rows]
            right_matrix = IncidenceMatrix(
                [right.features[column] for column in columns]
            )
            overlaps = right_matrix.overlaps(left_sets)
            union_sizes = (
                np.add.outer(
                    [len(shingles) for shingles in left_sets], right_matrix.sizes
                )
                - overlaps
            )
            links[np.ix_(rows, columns)] &= (
                overlaps * self.threshold.denominator
                >= union_sizes * self.threshold.numerator
            )
        return links

    def _shingle_sets(self, block: pa.Table) -> list[np.ndarray]:
        shingle_sets = []
        for word_hashes in hash_words(block["text"].combine_chunks()):
            num_shingles = max(1, len(word_hashes) - self.shingle_words + 1)
            shingles = word_hashes[:num_shingles]
            for start in range(1, min(self.shingle_words, len(word_hashes))):
                shingles = (
                    shingles * GOLDEN_GAMMA + word_hashes[start : start + num_shingles]
                )
            shingle_sets.append(deduplicate_sorted(np.sort(shingles.view(np.int64))))
        return shingle_sets

    def _marks(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Truncate shingle hashes to fingerprints (bucket id plus 32 bits). Collisions only inflate frequencies."""
        return np.concatenate(shingle_sets) >> (32 - self.bucket_bits)


def _aggregate_bucket_counts(parcels: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return frequency levels per block, preserving its fingerprint order."""
    (fingerprints, offsets), (counts, _) = _unpack_arrays(
        parcels["marks"], np.uint32
    ), _unpack_arrays(parcels["counts"], np.uint32)
    _, inverse_indices = np.unique(fingerprints, return_inverse=True)
    levels = np.round(
        np.log2(np.bincount(inverse_indices, counts)) * _LEVELS_PER_DOUBLING
    ).astype(np.uint8)
    return parcels.select(["sender", "bucket"]).append_column(
        "levels", _pack_arrays(levels[inverse_indices], offsets)
    )


def _pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [segment.tobytes() for segment in split_at_offsets(values, offsets)],
        pa.binary(),
    )


def _unpack_arrays(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    buffers = column.to_pylist()
    return (
        np.frombuffer(b"".join(buffers), dtype),
        lengths_to_offsets([len(buffer) for buffer in buffers])
        // np.dtype(dtype).itemsize,
    )


def query_jaccard_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.9 on three-word shingles."""
    groups = jaccard_groups(
        read_table(spark, corpus_dir), shingle_words=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id")
