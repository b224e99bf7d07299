"""Language identification with a string kernel.

Similarity is the blended-spectrum presence kernel: the number of distinct character n-grams (n = 1 to 3) shared
by two texts, normalised to 1 for identical texts. A one-vs-rest classifier is fitted by kernel ridge regression.
The Nyström approximation restricts the solution to a small set of landmark texts, so scoring a batch takes two
matrix products: texts with landmarks, and the result with the coefficients.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    array_position,
    arrow_udf,
    coalesce,
    col,
    explode,
    get,
    left,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tracemill.llm.arrays import (
    IncidenceMatrix,
    iter_chunk_slices,
    decode_texts,
    deduplicate_sorted,
    from_list_array,
    lengths_to_offsets,
    to_list_array,
)
from tracemill.llm.corpus import doc_id, in_fold, read_table, text_or_empty
from tracemill.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Three code points pack into one bigint, so n-grams can be compared exactly.
_CODE_POINT_BITS = 21
_BATCH_BYTES = 2**20
_BATCH_TEXTS = 512
# Augment the training sample with prefixes of these lengths, since short texts have different n-gram profiles.
_EXCERPT_CHARS = [24, 120]


class _NgramExtractor:
    """Extracts lowercase character n-grams, treating anything other than a letter or mark as a space."""

    def __init__(self):
        self._symbols = np.zeros(sys.maxunicode + 1, np.int64)

    def spectra(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the distinct n-grams of each text in ascending order."""
        texts = [f" {text.lower()}   " for text in texts]
        symbols = self._symbols_of(
            np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        )
        all_trigrams = (
            symbols[:-2] << _CODE_POINT_BITS | symbols[1:-1]
        ) << _CODE_POINT_BITS | symbols[2:]
        offsets = lengths_to_offsets([len(text) for text in texts]).tolist()
        ngram_sets = []
        for start, end in zip(offsets, offsets[1:]):
            trigrams = deduplicate_sorted(np.sort(all_trigrams[start : end - 2]))
            bigrams = deduplicate_sorted(trigrams >> _CODE_POINT_BITS)
            ngram_sets.append(
                np.concatenate(
                    [deduplicate_sorted(bigrams >> _CODE_POINT_BITS), bigrams, trigrams]
                )
            )
        return ngram_sets

    def _symbols_of(self, code_points: np.ndarray) -> np.ndarray:
        symbols = self._symbols.take(code_points)
        if symbols.all():
            return symbols
        for code_point in np.unique(code_points[symbols == 0]).tolist():
            self._symbols[code_point] = (
                code_point
                if unicodedata.category(chr(code_point))[0] in "LM"
                else ord(" ")
            )
        return self._symbols.take(code_points)


def presence_kernel(
    ngram_sets: Sequence[np.ndarray], landmarks: IncidenceMatrix
) -> np.ndarray:
    """Return the similarity matrix, with one row per n-gram set and one column per landmark."""
    return landmarks.overlaps(ngram_sets) / np.sqrt(
        np.outer([len(ngrams) for ngrams in ngram_sets], landmarks.sizes)
    )


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted classifier: language labels, landmark n-grams and a landmark-by-language coefficient matrix."""

    languages: Sequence[str] = ()
    landmarks: IncidenceMatrix | None = None
    coefficients: np.ndarray | None = None

    def identify(self, text: Column) -> Column:
        """Return a struct column with the predicted language, ``lang_pred``, and a ``score`` from 0 to 1.

        The score is the predicted language's share of all positive regression outputs. Ties are broken by
        language name. Null texts and texts without letters return ``und`` with score 0, as do all texts if
        the classifier has no languages. The prediction depends only on the text, which is never truncated.
        """

        @arrow_udf("lang_pred string, score double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            extractor = _NgramExtractor()
            for texts in batches:
                yield pa.concat_arrays(
                    [
                        self._predict(batch, extractor)
                        for batch in _iter_text_batches(texts)
                    ]
                )

        return predict(coalesce(text.cast("string"), lit("")))

    def _predict(self, texts: list[str], extractor: _NgramExtractor) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rows_with_letters = [
            row for row, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if rows_with_letters and self.languages:
            kernel = presence_kernel(
                extractor.spectra([texts[row] for row in rows_with_letters]),
                self.landmarks,
            )
            outputs = kernel @ self.coefficients
            clipped_outputs = outputs.clip(min=1e-9)
            labels[rows_with_letters] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[rows_with_letters] = clipped_outputs.max(
                axis=1
            ) / clipped_outputs.sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores.round(9)], ["lang_pred", "score"]
        )


def train_language_classifier(
    train_df: DataFrame,
    sample_rows: int = 4000,
    landmarks: int = 256,
    reg_param: float = 0.01,
) -> LanguageClassifier:
    """Fit a classifier to the ``text`` and ``lang`` of at most ``sample_rows`` distinct labelled rows.

    The sample and its ``landmarks`` are selected by text hash, stratified evenly by language. Rows with no
    label or no letters are dropped, and the rest are deduplicated. Texts stay on the executors: only the
    landmark n-grams and the sample's kernel matrix are collected to solve for the coefficients.
    Empty input returns a classifier with no languages. Other columns are ignored.
    """
    train_df = train_df.select(text_or_empty(), col("lang").cast("string"))
    train_df = train_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    unit_hash = shiftrightunsigned(xxhash64("text"), 11) / 2**53
    stats = (
        train_df.groupBy("lang")
        .agg(approx_count_distinct(unit_hash), F.min(unit_hash))
        .orderBy("lang")
        .collect()
    )
    if not stats:
        return LanguageClassifier()
    languages, counts, min_hashes = map(list, zip(*stats))

    # Scaling the hash, uniform in [0, 1), by the text count approximates a zero-based rank within each language.
    label = (array_position(lit(languages), col("lang")) - 1).cast("int")
    rank = (unit_hash - get(lit(min_hashes), label)) * get(lit(counts), label)
    ranked_df = train_df.select(rank.alias("rank"), label.alias("label"), "text")
    with scratch_scope():
        sample_df = materialize(
            ranked_df.filter(col("rank") < sample_rows / len(languages)).distinct()
        )
        ranks = [
            row.rank
            for row in sample_df.select("rank")
            .orderBy("rank")
            .limit(sample_rows)
            .collect()
        ]
        landmark_ngrams = _select_landmarks(
            sample_df.filter(col("rank") <= ranks[:landmarks][-1])
        )
        kernel, labels = _compute_kernel_rows(
            sample_df.filter(col("rank") <= ranks[-1]), IncidenceMatrix(landmark_ngrams)
        )

    # Projecting onto an orthonormal basis of the landmarks reduces the problem to ordinary ridge regression.
    eigenvalues, eigenvectors = np.linalg.eigh(
        presence_kernel(landmark_ngrams, IncidenceMatrix(landmark_ngrams))
    )
    basis = eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
        eigenvalues[eigenvalues > 1e-8]
    )
    features = kernel @ basis
    targets = np.eye(len(languages))[labels]
    solution = np.linalg.solve(
        features.T @ features + reg_param * np.eye(basis.shape[1]), features.T @ targets
    )
    return LanguageClassifier(
        languages, IncidenceMatrix(landmark_ngrams), basis @ solution
    )


def _iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    for chunk in iter_chunk_slices(texts, _BATCH_BYTES):
        strings = decode_texts(texts[chunk])
        yield from (
            strings[start : start + _BATCH_TEXTS]
            for start in range(0, len(strings), _BATCH_TEXTS)
        )


def _select_landmarks(sample_df: DataFrame) -> list[np.ndarray]:
    @arrow_udf("array<long>")
    def extract_ngrams(texts: pa.Array) -> pa.Array:
        extractor = _NgramExtractor()
        return to_list_array(
            [
                ngrams
                for batch in _iter_text_batches(texts)
                for ngrams in extractor.spectra(batch)
            ],
            np.int64,
        )

    table = sample_df.select(
        "rank", "label", extract_ngrams("text").alias("grams")
    ).toArrow()
    return from_list_array(
        table.sort_by([("rank", "ascending"), ("label", "ascending")])[
            "grams"
        ].combine_chunks()
    )


def _compute_kernel_rows(
    sample_df: DataFrame, landmarks: IncidenceMatrix
) -> tuple[np.ndarray, np.ndarray]:
    """Return the kernel matrix of the sampled texts and their prefixes against the landmarks, and the row labels."""

    @arrow_udf("array<double>")
    def compute_similarities(texts: pa.Array) -> pa.Array:
        extractor = _NgramExtractor()
        rows = [
            row
            for batch in _iter_text_batches(texts)
            for row in presence_kernel(extractor.spectra(batch), landmarks)
        ]
        return to_list_array(rows, np.float64)

    text_variants = array_distinct(
        array("text", *[left("text", lit(length)) for length in _EXCERPT_CHARS])
    )
    examples_df = sample_df.select("label", explode(text_variants).alias("text"))
    table = examples_df.select(
        "label", compute_similarities("text").alias("kernel")
    ).toArrow()
    return (
        np.stack(from_list_array(table["kernel"].combine_chunks())),
        table["label"].to_numpy(),
    )


def query_document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one fifth of them from training."""
    documents = read_table(spark, corpus_dir)
    is_held_out = in_fold(0, 5)
    prediction = train_language_classifier(documents.filter(~is_held_out)).identify(
        col("text")
    )
    predictions_df = documents.select(
        doc_id(), is_held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions_df.select("doc_id", "held_out", "prediction.*")
