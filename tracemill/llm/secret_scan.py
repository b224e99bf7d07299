"""Detect credentials in text using regex rules and formats learned from labelled examples.

The rules provide the initial labelled examples. One probabilistic automaton is fitted per credential kind, plus
a background model fitted on the corpus's long plain words. Each sequence of key-like characters is then scored by
the log-likelihood ratio of the best credential format to the background. This detects keys that lack the context
a rule looks for, or are shorter than a rule requires.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import partial
from heapq import nsmallest
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    length,
    lit,
    pmod,
    row_number,
    sha2,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tracemill.llm.arrays import iter_chunk_slices, decode_texts
from tracemill.llm.automata import Automaton
from tracemill.llm.corpus import doc_id, read_table, text_or_empty

INFERRED_KIND = "format"
PLAIN_KIND = "plain"


class DetectionRule(NamedTuple):
    """A regex whose single capture group is the credential, which must have at least ``shortest`` characters."""

    pattern: str
    shortest: int = 0


DETECTION_RULES = {
    "assign": DetectionRule(
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": DetectionRule(r"(AKIA[A-Z0-9]{16,})"),
    "hex": DetectionRule(r"([0-9a-f]{24,})"),
}
_CANDIDATE_RULE = DetectionRule(r"([A-Za-z0-9+/_-]{16,})")
_CHARACTER_CLASSES = [
    set(string.digits),
    set(string.ascii_lowercase),
    set(string.ascii_uppercase),
    set("+/_-"),
]

# With fewer examples, no statistical test can distinguish any two automaton states.
_MIN_EXAMPLES = 8
_CHUNK_BYTES = 2**21
_EXAMPLES_PER_BUCKET = 10
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


class _Match(NamedTuple):
    kind: str
    start: int
    end: int
    value: str


class SecretFormats:
    """One automaton per credential kind with enough examples. ``PLAIN_KIND`` examples train the background model."""

    def __init__(self, examples: Mapping[str, Collection[str]]):
        self.credentials = {
            kind: Automaton(values)
            for kind, values in examples.items()
            if len(values) >= _MIN_EXAMPLES
        }
        self.plain = self.credentials.pop(PLAIN_KIND, None)

    def score(self, value: str) -> float | None:
        """Return the log2 likelihood ratio of the best credential format to the background, or None without formats.

        The background is the likelier of the plain-word model and a uniform model over the value's character classes.
        """
        if not self.credentials:
            return None
        alphabet_size = sum(
            len(char_class)
            for char_class in _CHARACTER_CLASSES
            if not char_class.isdisjoint(value)
        )
        background = -len(value) * math.log2(max(alphabet_size, 2)) - math.log2(
            len(value) * (len(value) + 1)
        )
        if self.plain:
            background = max(background, self.plain.log2_likelihood(value))
        return (
            max(
                automaton.log2_likelihood(value)
                for automaton in self.credentials.values()
            )
            - background
        )


def learn_formats(
    documents: DataFrame,
    known_df: DataFrame | None = None,
    examples_per_kind: int = 1000,
    max_length: int = 128,
) -> SecretFormats:
    """Learn formats from the rule matches in all documents and the ``kind`` and ``value`` rows of ``known_df``.

    Each automaton is fitted on at most ``examples_per_kind`` distinct values of up to ``max_length``
    characters. Sampling is hash-based, so duplicates and row order do not affect the model.
    """
    sample_partition = partial(_sample_examples, examples_per_kind, max_length)
    examples = documents.select(text_or_empty()).mapInArrow(
        sample_partition, "kind string, value string, draw long"
    )
    if known_df is not None:
        known_df = known_df.where(
            col("kind").isNotNull() & (length("value") <= max_length)
        )
        # Set the sign bit so that known credentials sort before all other examples.
        examples = examples.union(
            known_df.select("kind", "value", xxhash64("value").bitwiseOR(-(2**63)))
        )

    # Sample each hash bucket separately to avoid shuffling all examples of a kind into one task.
    num_buckets = math.ceil(examples_per_kind / _EXAMPLES_PER_BUCKET)
    rank = row_number().over(
        Window.partitionBy("kind", pmod("draw", lit(num_buckets))).orderBy(
            "draw", "value"
        )
    )
    sample = (
        examples.distinct()
        .withColumn("place", rank)
        .where(col("place") <= examples_per_kind // num_buckets)
    )
    examples_by_kind = defaultdict(set)
    for kind, value in sample.select("kind", "value").collect():
        examples_by_kind[kind].add(value)
    return SecretFormats(examples_by_kind)


def find_secrets(
    documents: DataFrame, formats: SecretFormats | None = None, min_score: float = 10.0
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, each with ``kind``, ``start``, ``end`` and ``score``.

    Offsets are in code points and ``end`` is exclusive. Every ``DETECTION_RULES`` match is a span; matches are
    leftmost and non-overlapping within a kind. A candidate scoring at least ``min_score`` bits is a span of kind
    ``format``, even if a rule also matched it. Spans are sorted by start, then by kind in rule order with
    ``format`` last. If ``formats`` is omitted, it is learned from ``documents``.

    Null and empty texts have no spans. Rows with null ids and duplicate rows are scanned normally. With too
    few training examples, only the rules apply and scores are null. Empty input returns no rows.
    """
    formats = formats or learn_formats(documents)

    def build_spans(matches: list[_Match]) -> list[tuple]:
        scored = [
            (match, formats.score(match.value))
            for match in sorted(matches, key=lambda match: match.start)
        ]
        return [
            (match.kind, match.start, match.end, score)
            for match, score in scored
            if match.kind != INFERRED_KIND or (score is not None and score >= min_score)
        ]

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [build_spans(matches) for matches in _find_matches(texts)], _SPANS_TYPE
        )

    return documents.select(doc_id(), scan(text_or_empty()).alias("spans"))


def _find_matches(texts: pa.Array) -> Iterator[list[_Match]]:
    """Yield one list per text, containing its rule matches followed by all candidate matches."""
    for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
        strings = decode_texts(texts[chunk])
        matches = [[] for _ in strings]
        for kind, rule in (DETECTION_RULES | {INFERRED_KIND: _CANDIDATE_RULE}).items():
            # Prefilter with Arrow's regex engine, which rejects non-matching texts much faster than Python's.
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts[chunk], rule.pattern)
            ).to_pylist():
                hits = re.finditer(rule.pattern, strings[row], re.ASCII)
                matches[row] += [
                    _Match(kind, *hit.span(), hit[1])
                    for hit in hits
                    if len(hit[1]) >= rule.shortest
                ]
        yield from matches


def _sample_examples(
    count: int, longest: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample a partition's ``count`` lowest-hash values per kind. Candidates without digits count as plain words."""

    def hash_value(value: str) -> int:
        return xxhash.xxh3_64_intdigest(value.encode()) >> 1

    samples = {kind: set() for kind in [*DETECTION_RULES, PLAIN_KIND]}
    for batch in batches:
        for matches in _find_matches(batch["text"]):
            labelled = {match.value for match in matches if match.kind != INFERRED_KIND}
            for kind, _, _, value in (
                match for match in matches if len(match.value) <= longest
            ):
                if kind != INFERRED_KIND:
                    samples[kind].add(value)
                elif value not in labelled and not any(map(str.isdigit, value)):
                    samples[PLAIN_KIND].add(value)
        samples = {
            kind: set(nsmallest(count, values, key=hash_value))
            for kind, values in samples.items()
        }
    if rows := [
        {"kind": kind, "value": value, "draw": hash_value(value)}
        for kind in samples
        for value in samples[kind]
    ]:
        yield pa.RecordBatch.from_pylist(rows)


def query_secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secret count per rule, a SHA-256 digest of those spans, and all detected spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_secrets(read_table(spark, corpus_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in DETECTION_RULES
        ],
        sha2(serialize_spans(filter_spans(*DETECTION_RULES)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
