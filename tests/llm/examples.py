"""Small document datasets and helpers for tests. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when, xxhash64

from tests.support.tables import frame

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *[
        "row_key",
        "size",
        "offset",
        "shard",
        "key",
        "node",
        "bucket",
        "piece",
        "content",
        "block",
        "name",
        "row",
    ],
    *[
        "kept",
        "score",
        "rank",
        "label",
        "length",
        "start",
        "target",
        "spans",
        "times",
        "place",
        "digest",
        "payload",
    ],
]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


# (doc_id, text, lang, source) rows covering nulls in every column, blank and long texts, ties, duplicate ids and rows.
EDGE_CASE_ROWS = [
    (9001, None, "en", "web"),
    (9002, "", None, None),
    (9003, " \t\r\n\v\f", "en", "web"),
    (9004, "12 + 34", "en", None),
    (9005, generate_text(1, 30_000), "en", "books"),
    (None, "a row without an id", "en", "web"),
    (None, "another nameless row here", None, "books"),
    (9006, "a row without an id", "en", "web"),
    (9007, "this row comes twice", "en", "web"),
    (9007, "this row comes twice", "en", "web"),
    (9008, "one id", "en", "web"),
    (9008, "but two different texts", "en", "web"),
    (-9009, "Ünïcödé and emoji 😀 \x00 İ", "en", "Ünïcödé"),
    (2**63 - 1, "THIS Row\ncomes   twice", "en", ""),
    (None, None, None, None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def documents(spark, rows: Sequence[tuple]) -> DataFrame:
    """Build a (doc_id, text, lang, source) DataFrame with extra conflicting columns. Rows may omit trailing fields."""
    return with_conflicting_columns(
        frame(spark, "doc_id bigint, text string, lang string, source string", rows)
    )


def make_skewed_documents(spark, num_rows: int, num_partitions: int) -> DataFrame:
    """Build a DataFrame in which every third row of each partition is document 0 and all other rows are unique."""
    doc_id = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    text = concat_ws(
        " ", *[xxhash64(doc_id, lit(word_index)) for word_index in range(8)]
    )
    return spark.range(0, num_rows, numPartitions=num_partitions).select(
        doc_id.alias("doc_id"), text.alias("text")
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def brute_force_components(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return each row's degree and the minimum id in its connected component, given edges between row indexes."""
    components = [{node} for node in range(len(ids))]
    degrees = [0] * len(ids)
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    min_ids = [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
    return list(zip(degrees, min_ids))
