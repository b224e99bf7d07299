"""Embedding near-duplicate detection using locality-sensitive filtering (LSF) with spherical caps.

A filter is a unit vector, and a vector passes it if their inner product exceeds a threshold. Similar vectors are
likely to pass a common filter, and dissimilar ones are not. Filters far outnumber vectors, so they are structured
as random product codes: each filter concatenates one short codeword per block of coordinates. All the filters a
vector passes can then be enumerated from its per-block inner products alone. This follows Becker, Ducas, Gama and
Laarhoven, "New Directions in Nearest Neighbor Searching with Applications to Lattice Sieving" (2016).
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, col, count, lit, zip_with

from tracemill.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_at_offsets,
    to_list_array,
)
from tracemill.llm.corpus import read_table, stored_result
from tracemill.llm.linking import Cell, link_rows

# Filters per input vector in each code, and the average number of filters a vector passes per code.
_FILTERS_PER_VECTOR = 64
_PASSES_PER_CODE = 2
_MIN_FILTERS = 2**16
_MAX_CODEWORDS_PER_BLOCK = 256
# Lower-dimensional vectors are projected up to this dimension so that no block is too narrow.
_MIN_DIMENSION = 64
_CALIBRATION_PAIRS = 4000
_VECTOR_BATCH_SIZE = 1024

_SIGNATURE_SCHEMA = "name long, digest binary, keys array<long>, features array<double>"


def random_rotation(dimension: int) -> np.ndarray:
    """Return a random rotation matrix for row vectors, used to balance their norm across coordinate blocks."""
    gaussian = np.random.default_rng(dimension).standard_normal(
        (max(dimension, _MIN_DIMENSION), dimension)
    )
    return np.linalg.qr(gaussian)[0].T


class ProductCode:
    """A random product code of at least ``filters`` filters, each made of one codeword per random coordinate block."""

    def __init__(self, dimension: int, filters: int, seed: int | Sequence[int]):
        rng = np.random.default_rng(seed)
        num_blocks = max(2, math.ceil(math.log(filters, _MAX_CODEWORDS_PER_BLOCK)))
        num_codewords = math.ceil(filters ** (1 / num_blocks))
        self.blocks = np.array_split(rng.permutation(dimension), num_blocks)
        codebooks = [
            rng.standard_normal((len(block), num_codewords)) for block in self.blocks
        ]
        self.codewords = [
            codebook / (np.linalg.norm(codebook, axis=0) * math.sqrt(num_blocks))
            for codebook in codebooks
        ]
        self.level = _spherical_cap_threshold(
            dimension, _PASSES_PER_CODE / num_codewords**num_blocks
        )
        self.first_key = int(rng.integers(2**62))

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter ids, covering every filter each unit vector passes.

        Filters are built block by block, pruning any prefix that cannot reach the threshold even with the best
        codewords of the remaining blocks. Every surviving prefix therefore extends to a passed filter.
        """
        scores = np.array(
            [
                vectors[:, block] @ codebook
                for block, codebook in zip(self.blocks, self.codewords)
            ]
        )
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - self.level
        rows = np.flatnonzero(slack >= 0)
        filter_ids = np.zeros(len(rows), np.int64)
        remaining_slack = slack[rows]
        for score_gaps in max_scores[:, :, None] - scores:
            candidate_rows, codeword_ids = np.nonzero(score_gaps <= slack[:, None])
            # Score gaps are below 2, so this key sorts by row and then by gap, and one search covers all rows.
            sort_keys = 2 * candidate_rows + score_gaps[candidate_rows, codeword_ids]
            order = np.argsort(sort_keys)
            starts = np.searchsorted(candidate_rows, rows)
            counts = (
                np.searchsorted(
                    sort_keys[order],
                    2 * rows + remaining_slack.clip(min=0),
                    side="right",
                )
                - starts
            )
            rows = np.repeat(rows, counts)
            selected_ids = codeword_ids[order[concat_ranges(starts, counts)]]
            filter_ids = (
                np.repeat(filter_ids, counts) * score_gaps.shape[1] + selected_ids
            )
            remaining_slack = (
                np.repeat(remaining_slack, counts) - score_gaps[rows, selected_ids]
            )
        return rows, filter_ids


def _spherical_cap_threshold(dimension: int, fraction: float) -> float:
    """Return the inner product threshold whose spherical cap covers ``fraction`` of the unit sphere."""
    thresholds = np.linspace(1, -1, 20_001)
    cumulative_mass = np.cumsum((1 - thresholds**2) ** ((dimension - 3) / 2))
    return float(np.interp(fraction * cumulative_mass[-1], cumulative_mass, thresholds))


def estimate_num_codes(
    dimension: int, filters: int, threshold: float, recall: float
) -> int:
    """Estimate by random sampling how many independent codes achieve ``recall`` for pairs at ``threshold``."""
    dimension = max(dimension, _MIN_DIMENSION)
    bases = np.linalg.qr(
        np.random.default_rng(0).standard_normal((_CALIBRATION_PAIRS, dimension, 2))
    )[0]
    code = ProductCode(dimension, filters, 0)
    matches = [
        set(zip(*code.decode(bases @ [cosine, math.sqrt(1 - cosine**2)])))
        for cosine in (1, threshold)
    ]
    num_collisions = len({row for row, _ in matches[0] & matches[1]})
    return math.ceil(
        math.log(1 - recall)
        / math.log(1 - (num_collisions + 1) / (_CALIBRATION_PAIRS + 2))
    )


@stored_result
def embedding_groups(
    embeddings: DataFrame, threshold: float = 0.9, recall: float = 0.999
) -> DataFrame:
    """Group embeddings into connected components, linking pairs with cosine similarity of at least ``threshold``.

    Takes ``vec_id`` and ``embedding`` columns and returns one row per input row: ``vec_id``, ``n_links``
    (links to other rows), ``component_id`` (the smallest id in the component) and ``kept`` (whether the
    row has that id). Every link is verified in double precision. A pair exactly at ``threshold`` is found
    with probability ``recall``, and more similar pairs with higher probability. Code size scales with
    the row count, which keeps false-positive candidates per vector low.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Vectors of
    different dimensions are never linked. Duplicate rows are linked to each other. A null id is never the
    ``component_id`` of a component with a non-null id. Empty input returns no rows, and other columns
    are ignored.
    """
    vectors = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    row_count, dimension = vectors.agg(
        count("*"), F.max(array_size("embedding"))
    ).first()
    filters = max(_MIN_FILTERS, _FILTERS_PER_VECTOR * row_count)
    code_count = estimate_num_codes(dimension or 0, filters, threshold, recall)
    signatures = vectors.mapInArrow(
        partial(_compute_signatures, filters, code_count), _SIGNATURE_SCHEMA
    ).withColumn("needed", lit(1))

    def find_links(left: Cell, right: Cell) -> np.ndarray:
        return np.array(left.features) @ np.array(right.features).T >= threshold

    def is_within_core_radius(left: Column, right: Column) -> Column:
        """Check for less than half the threshold angle. All vectors that close to a centre are linked pairwise."""
        cosine = aggregate(
            zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
        )
        return cosine > math.sqrt((1 + threshold) / 2) + 1e-9

    return link_rows(signatures, find_links, is_within_core_radius).selectExpr(
        "name AS vec_id", "n_links", "first AS component_id", "name <=> first AS kept"
    )


def _compute_signatures(
    filters: int, code_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of L2-normalized vectors, each with its digest and the keys of all the filters it passes."""

    @lru_cache(maxsize=4)
    def get_rotation_and_codes(dimension: int) -> tuple[np.ndarray, list[ProductCode]]:
        rotation = random_rotation(dimension)
        return rotation, [
            ProductCode(rotation.shape[1], filters, [dimension, seed])
            for seed in range(code_count)
        ]

    for batch in batches:
        for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
            ids, embeddings = batch.slice(start, _VECTOR_BATCH_SIZE).columns
            unit_vectors = [
                _normalize_vector(vector) for vector in from_list_array(embeddings)
            ]
            keys_by_row = {}
            for dimension in {len(vector) for vector in unit_vectors} - {0}:
                rows = [
                    row
                    for row, vector in enumerate(unit_vectors)
                    if len(vector) == dimension
                ]
                keys_by_row.update(
                    zip(
                        rows,
                        _compute_filter_keys(
                            np.array([unit_vectors[row] for row in rows]),
                            *get_rotation_and_codes(dimension),
                        ),
                    )
                )
            digests = [
                xxhash.xxh3_128_digest(vector) if len(vector) else None
                for vector in unit_vectors
            ]
            yield pa.record_batch(
                {
                    "name": ids,
                    "digest": pa.array(digests, pa.binary()),
                    "keys": to_list_array(
                        [keys_by_row.get(row, []) for row in range(len(unit_vectors))],
                        np.int64,
                    ),
                    "features": to_list_array(unit_vectors, np.float64),
                }
            )


def _normalize_vector(vector: np.ndarray) -> np.ndarray:
    """L2-normalize a vector, or return an empty array if it is empty, zero or non-finite. Prescaling avoids overflow."""
    max_abs = np.abs(vector).max(initial=0)
    if not 0 < max_abs < math.inf:
        return vector[:0]
    scaled = vector / max_abs
    return scaled / math.sqrt(scaled @ scaled)


def _compute_filter_keys(
    vectors: np.ndarray, rotation: np.ndarray, codes: list[ProductCode]
) -> list[np.ndarray]:
    rotated = vectors @ rotation
    matches = [code.decode(rotated) for code in codes]
    rows = np.concatenate([rows for rows, _ in matches])
    keys = np.concatenate(
        [filter_ids + code.first_key for code, (_, filter_ids) in zip(codes, matches)]
    )
    return split_at_offsets(
        keys[np.argsort(rows)],
        lengths_to_offsets(np.bincount(rows, minlength=len(vectors))),
    )


def query_embedding_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at a cosine similarity threshold of 0.9."""
    return embedding_groups(read_table(spark, corpus_dir, "embeddings"))
