"""Document scoring with a recurrent language model trained on the corpus.

Texts are split on ASCII whitespace with A to Z lowercased. Each word is identified by a 64-bit hash, and an end
token is appended. The network predicts the most frequent words plus a "rare" class, whose probability is divided
among the other words by count. Its scores therefore cover the same event space as the add-one smoothed unigram
baseline, and the two are directly comparable.

Training counts the words of all documents and then runs one epoch, split into phases. In each phase, every task
trains a replica of the network on its partition, and the weights are averaged. Word counts stay in a DataFrame.
Only a bounded number of frequent words are sent to the tasks; the remainder contain no hot keys and are joined.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from tracemill.llm.arrays import (
    from_list_array,
    hash_words,
    split_batches_by_size,
    lengths_to_offsets,
    to_list_array,
)
from tracemill.llm.corpus import doc_id, in_fold, read_table, text_or_empty
from tracemill.llm.gru import Network, NetworkShape, Trainer
from tracemill.operators.skew import skew_aware_join
from tracemill.scratch import materialize, materialize_and_measure, stored_rows

_END_WORD = 0
_RARE_TOKEN = 0
_CHUNK_BYTES = 2**24
_WEIGHTS_PER_SLICE = 512
# Measured in sixteenths of the documents. Early phases are short so that replicas synchronize before they diverge.
_PHASE_BOUNDS = [0, 1, 4, 16]

_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, count_logs double, score double, tail array<long>"


@dataclass(frozen=True)
class Vocabulary:
    """The end token followed by the most frequent ``words``, with their ``counts``.

    Network token 0 is the "rare" class, and subsequent tokens map to the first ``predicted`` words.
    ``mass`` is the total corpus count after add-one smoothing, including one count for unknown words.
    """

    words: np.ndarray
    counts: np.ndarray
    predicted: int
    mass: int

    @property
    def token_counts(self) -> np.ndarray:
        """The smoothed count of each network token, out of ``mass``."""
        smoothed_counts = self.counts[: self.predicted] + 1
        return np.append(max(1, self.mass - smoothed_counts.sum()), smoothed_counts)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's vocabulary index (-1 if missing) and token id."""
        indices = self._index.get_indexer(words).astype(np.int32)
        return indices, np.where(indices < self.predicted, indices + 1, _RARE_TOKEN)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the ``count`` of every ``word``, the frequent-word vocabulary and the network weights."""

    counts: DataFrame
    train_tokens: int
    vocabulary: Vocabulary
    shape: NetworkShape
    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` per row.

        The scores are log10 probabilities of the full text under the unigram baseline and the network, respectively.
        Null or blank texts contain only the end token. Null ids and duplicate rows are scored normally, and empty
        input returns no rows. Hidden state is carried across a text of any length. Other columns are ignored.
        """
        score_fn = partial(_score_partition, self.vocabulary, self.shape, self.weights)
        partial_scores_df = documents.select(doc_id(), text_or_empty()).mapInArrow(
            score_fn, _PARTIAL_SCORES_SCHEMA
        )
        partial_scores_df = materialize(
            partial_scores_df.withColumn("row", monotonically_increasing_id())
        )
        tail_words_df = partial_scores_df.select("row", explode("tail").alias("word"))
        tail_stats_df = (
            skew_aware_join(tail_words_df, self.counts, ["word"], like=tail_words_df)
            .groupBy("row")
            .agg(
                count("*").alias("tail_known"),
                F.sum(log10(col("count") + 1)).alias("tail_logs"),
            )
        )
        scores_df = (
            partial_scores_df.drop("tail")
            .join(tail_stats_df, "row", "left")
            .fillna(0, ["tail_known", "tail_logs"])
        )
        base_score = (
            col("count_logs")
            + col("tail_logs")
            - col("n_tokens") * math.log10(self.vocabulary.mass)
        )
        return scores_df.select(
            "doc_id",
            "n_tokens",
            (col("n_known") + col("tail_known")).alias("n_known"),
            base_score.alias("base_score"),
            (col("score") + col("tail_logs")).alias("score"),
        )


def train_language_model(
    documents: DataFrame,
    shape: NetworkShape = NetworkShape(),
    learning_rate: float = 0.01,
    frequent_words: int = 2**19,
) -> LanguageModel:
    """Compute word counts and train a network for one epoch over all documents.

    At most ``frequent_words`` counts are sent to the tasks, which only affects cost. The weights vary
    slightly with input partitioning. Null texts are treated as empty, and rows are not deduplicated.
    Empty input returns a model that treats every word as unknown.
    """
    texts_df = documents.select(doc_id(), text_or_empty())
    counts_df, totals = materialize_and_measure(
        texts_df.select("text")
        .mapInArrow(_count, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("count")),
        tokens=coalesce(F.sum("count"), lit(0)),
        ends=coalesce(F.sum(when(col("word") == _END_WORD, col("count"))), lit(0)),
    )
    top_words = _get_most_frequent_words(
        counts_df.where(col("word") != _END_WORD), frequent_words
    )
    vocabulary = Vocabulary(
        words=np.append(_END_WORD, top_words["word"].to_numpy()),
        counts=np.append(totals["ends"], top_words["count"].to_numpy()),
        predicted=shape.tokens - 1,
        mass=totals["tokens"] + stored_rows(counts_df) + 1,
    )

    weights = Network.from_frequencies(shape, vocabulary.token_counts).weights
    bucket = pmod(xxhash64("doc_id"), lit(_PHASE_BOUNDS[-1]))
    for start, end in pairwise(_PHASE_BOUNDS):
        train_fn = partial(_train_partition, vocabulary, shape, weights, learning_rate)
        replicas_df = texts_df.where(bucket.between(start, end - 1)).mapInArrow(
            train_fn, "at long, n long, weights array<float>"
        )
        slices = (
            replicas_df.groupBy("at")
            .applyInArrow(_average_weights, "at long, weights array<float>")
            .toArrow()
        )
        if len(slices):
            weights = (
                slices.sort_by("at")["weights"].combine_chunks().flatten().to_numpy()
            )
    return LanguageModel(counts_df, totals["tokens"], vocabulary, shape, weights)


def _get_most_frequent_words(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` words by descending count. Words with equal counts are kept or dropped together."""
    histogram = (
        counts_df.groupBy("count")
        .agg(count("*").alias("words"))
        .orderBy(desc("count"))
        .limit(limit)
        .toArrow()
    )
    top_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) <= limit
    ]
    top_words_df = counts_df.where(
        col("count") >= int(top_counts[-1]) if len(top_counts) else lit(False)
    )
    return top_words_df.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )


def _build_word_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes and per-text lengths, including an end token after each text."""
    hashes_per_text = hash_words(texts)
    end_token = np.array([_END_WORD], np.uint64)
    stream = np.concatenate(
        [part for hashes in hashes_per_text for part in (hashes, end_token)]
    ).view(np.int64)
    return stream, np.array([len(hashes) + 1 for hashes in hashes_per_text])


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches_by_size(batches, _CHUNK_BYTES):
        yield pa.record_batch(
            list(np.unique(_build_word_stream(chunk["text"])[0], return_counts=True)),
            ["word", "n"],
        )


def _train_partition(
    vocabulary: Vocabulary,
    shape: NetworkShape,
    weights: np.ndarray,
    learning_rate: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield the updated weights in slices, with the number of tokens processed."""
    trainer = Trainer(Network(shape, weights.copy()), learning_rate)
    tokens_read = 0
    for chunk in split_batches_by_size(batches, _CHUNK_BYTES):
        _, tokens = vocabulary.look_up(_build_word_stream(chunk["text"])[0])
        trainer.learn(tokens)
        tokens_read += len(tokens)
    if tokens_read:
        offsets = np.arange(0, len(weights), _WEIGHTS_PER_SLICE)
        slices = to_list_array(
            np.split(trainer.network.weights, offsets[1:]), np.float32
        )
        yield pa.record_batch(
            {"at": offsets, "n": np.full(len(offsets), tokens_read), "weights": slices}
        )


def _average_weights(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    weighted_sum, n_tokens = 0.0, 0
    for batch in batches:
        weighted_sum += batch["n"].to_numpy() @ np.array(
            from_list_array(batch["weights"]), np.float64
        )
        n_tokens += batch["n"].to_numpy().sum()
    yield pa.record_batch(
        {
            "at": [key[0].as_py()],
            "weights": to_list_array([weighted_sum / n_tokens], np.float32),
        }
    )


def _score_partition(
    vocabulary: Vocabulary,
    shape: NetworkShape,
    weights: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial scores per text. Out-of-vocabulary words are scored as unseen and returned in ``tail``."""
    network = Network(shape, weights)
    vocab_log_counts = np.append(np.log10(vocabulary.counts + 1), 0.0)
    log_rare_mass = math.log10(vocabulary.token_counts[_RARE_TOKEN])
    for chunk in split_batches_by_size(batches, _CHUNK_BYTES):
        words, lengths = _build_word_stream(chunk["text"])
        vocab_idx, tokens = vocabulary.look_up(words)
        log_counts = vocab_log_counts[vocab_idx]
        offsets = lengths_to_offsets(lengths)
        tail_idx = np.flatnonzero(vocab_idx < 0)
        sum_per_text = partial(np.add.reduceat, indices=offsets[:-1])
        rare_log_probs = sum_per_text(
            np.where(tokens == _RARE_TOKEN, log_counts - log_rare_mass, 0.0)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": lengths,
                "n_known": sum_per_text(log_counts > 0, dtype=np.int64),
                "count_logs": sum_per_text(log_counts),
                "score": network.log_likelihoods(tokens, lengths) / math.log(10)
                + rare_log_probs,
                "tail": pa.ListArray.from_arrays(
                    np.searchsorted(tail_idx, offsets), words[tail_idx]
                ),
            }
        )


def query_document_likelihoods(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute the log probability of every document, holding out one seventh of them from training."""
    documents = read_table(spark, corpus_dir)
    is_held_out = in_fold(2, 7)
    model = train_language_model(documents.where(~is_held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
