"""Exact deduplication using Grace hash partitioning.

Records are partitioned by content hash, and each bucket is deduplicated in an open-addressing hash table that
compares full content, so hash collisions cannot cause false matches. A bucket too large for its table is salted
into sub-buckets that fit. Each sub-bucket is reduced to one record per distinct content, those records are
spilled to the shared scratch directory, and the next recursion level repartitions them with a different hash.
Heavily duplicated content therefore shrinks at every level instead of overflowing indefinitely.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    least,
    length,
    lit,
    pmod,
    replace,
    xxhash64,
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
from tracemill.operators.skew import skew_aware_join
from tracemill.scratch import materialize, materialize_and_measure, stored_rows
from tracemill.session import get_shuffle_partitions

ASCII_WHITE_SPACE = " \t\n\v\f\r"

_RECORD_OVERHEAD_BYTES = 200
_BUCKETS_PER_PARTITION = 4
_MIN_TABLE_BYTES = 2**18
# A hash table accepts this many records regardless of their size, so every recursion level makes progress.
_MIN_TABLE_RECORDS = 8

_RESULT_COLUMNS = [
    "doc_id",
    "row_key",
    "origin",
    "keep_id",
    "group_size",
    "kept",
    "text_sha256",
]
_RESOLVED_SCHEMA = (
    "doc_id long, row_key string, origin string, chars int, keep_id long, group_size long, kept boolean, "
    "text_sha256 string, spilled_as string, content binary"
)


class ContentHashTable:
    """An open-addressing hash table with linear probing that assigns sequential ids, from 0, to distinct contents."""

    def __init__(self, hash_of=xxhash.xxh3_64_intdigest):
        self.contents: list[bytes] = []
        self._hash_of = hash_of
        self._slots: list[int | None] = [None] * 1024

    def number(self, content: bytes) -> int:
        """Return the id of ``content``, inserting it if absent."""
        slot = self._probe(content)
        content_id = self._slots[slot]
        if content_id is None:
            content_id = self._slots[slot] = len(self.contents)
            self.contents.append(content)
            if 2 * len(self.contents) > len(self._slots):
                self._grow()
        return content_id

    def _probe(self, content: bytes) -> int:
        slot = self._hash_of(content) % len(self._slots)
        while (
            self._slots[slot] is not None
            and self.contents[self._slots[slot]] != content
        ):
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        self._slots = [None] * (4 * len(self._slots))
        for content_id, content in enumerate(self.contents):
            self._slots[self._probe(content)] = content_id


@dataclass
class _DuplicateGroup:
    """Records with identical content in a bucket: the input row count they represent and the record to keep."""

    size: int
    best_rank: tuple
    best_row: int


@stored_result
def exact_duplicates(
    documents: DataFrame, ignored: str = ASCII_WHITE_SPACE, table_bytes: int = 2**24
) -> DataFrame:
    """Group documents whose text is identical after removing the ``ignored`` characters.

    Returns one row per input row: ``doc_id``, ``row_key``, ``keep_id``, ``group_size``, ``kept`` and the
    ``text_sha256`` of the normalized text. Exactly one row per group is kept: the one whose text has the
    most code points, with ties broken by smallest id. Each task's hash table is limited to roughly
    ``table_bytes``.

    Null text is treated as empty, so it matches all blank texts. Null ids rank last. Only one copy of a
    duplicate row is kept, but all count towards ``group_size``. Empty input returns no rows.
    """
    content = reduce(
        lambda text, character: replace(text, lit(character)), ignored, text_or_empty()
    )
    records = documents.select(
        doc_id(),
        row_key(),
        lit("").alias("origin"),
        length(text_or_empty()).alias("chars"),
        lit(1).cast("long").alias("group_size"),
        content.cast("binary").alias("content"),
    )
    return _resolve(records, 0, table_bytes).drop("origin")


def _resolve(records: DataFrame, level: int, table_bytes: int) -> DataFrame:
    """Return each record's deduplication result. In recursive calls, a record represents the parent group in ``origin``."""
    content_hash = xxhash64(lit(level), "content")
    record_sizes, metrics = materialize_and_measure(
        records.select(
            content_hash.alias("hash"),
            (length("content") + _RECORD_OVERHEAD_BYTES).alias("bytes"),
        ),
        bytes=coalesce(F.sum("bytes"), lit(1)),
    )
    # Size buckets so that hash tables are half full on average and there are enough to keep every task busy.
    target_bucket_bytes = metrics["bytes"] / (
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(records.sparkSession)
    )
    capacity = min(table_bytes, max(_MIN_TABLE_BYTES, 2 * target_bucket_bytes))
    num_buckets = lit(math.ceil(2 * metrics["bytes"] / capacity))
    load_factor = F.sum(least("bytes", lit(capacity / _MIN_TABLE_RECORDS))) / capacity
    oversized_buckets = materialize(
        record_sizes.groupBy(pmod("hash", num_buckets).alias("bucket"))
        .agg(ceil(load_factor).alias("pieces"))
        .filter("pieces > 1")
    )

    salt = row_salt(lit(level), "row_key", "origin")
    bucketed = records.withColumns(
        {"bucket": pmod(content_hash, num_buckets), "salt": salt}
    )
    salted = skew_aware_join(
        bucketed, oversized_buckets, ["bucket"], "left"
    ).withColumn("piece", pmod("salt", "pieces"))
    partition_key = (col("bucket") + coalesce("piece", lit(0))).cast("int")
    grouped = group_round_robin(
        salted.drop("salt", "pieces").withColumn("turn", partition_key),
        "turn",
        "bucket",
        "piece",
    )
    resolved = grouped.applyInArrow(_deduplicate_bucket, _RESOLVED_SCHEMA)
    if not stored_rows(oversized_buckets):
        return resolved.select(*_RESULT_COLUMNS)

    resolved = materialize(resolved)
    completed = resolved.filter("spilled_as IS NULL")
    pending = resolved.filter("spilled_as IS NOT NULL")
    spilled = (
        pending.filter("kept")
        .withColumn("origin", col("spilled_as"))
        .select(*records.columns)
    )
    spill_results = _resolve(spilled, level + 1, table_bytes).selectExpr(
        "origin AS spilled_as", "keep_id", "group_size", "kept AS group_wins"
    )
    merged = skew_aware_join(
        pending.drop("keep_id", "group_size", "content"),
        spill_results,
        ["spilled_as"],
        like=pending,
    )
    return completed.select(*_RESULT_COLUMNS).union(
        merged.withColumn("kept", expr("kept AND group_wins")).select(*_RESULT_COLUMNS)
    )


def _deduplicate_bucket(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a bucket or sub-bucket in a hash table. Sub-buckets also emit kept rows' content for the next level."""
    _, bucket, sub_bucket = (part.as_py() for part in key)
    hash_table = ContentHashTable()
    groups = {}
    content_ids = []
    metadata_batches = []
    for batch in batches:
        # take() copies the rows, so the batch and its content column can be freed.
        metadata_batches.append(
            batch.select(["doc_id", "row_key", "origin", "chars"]).take(
                list(range(len(batch)))
            )
        )
        for record in batch.to_pylist():
            content_id = hash_table.number(record["content"])
            rank = (
                -record["chars"],
                record["doc_id"] is None,
                record["doc_id"] or 0,
                record["row_key"],
            )
            group = groups.setdefault(
                content_id, _DuplicateGroup(0, rank, len(content_ids))
            )
            group.size += record["group_size"]
            if rank < group.best_rank:
                group.best_rank, group.best_row = rank, len(content_ids)
            content_ids.append(content_id)

    metadata = pa.Table.from_batches(metadata_batches)
    best_rows = [groups[content_id].best_row for content_id in content_ids]
    keep_mask = [best_row == row for row, best_row in enumerate(best_rows)]
    should_spill = sub_bucket is not None
    result_columns = {
        "keep_id": metadata["doc_id"].take(best_rows),
        "group_size": pa.array(
            [groups[content_id].size for content_id in content_ids], pa.int64()
        ),
        "kept": keep_mask,
        "text_sha256": pa.array(
            [hashlib.sha256(content).hexdigest() for content in hash_table.contents]
        ).take(content_ids),
        "spilled_as": pa.array(
            [
                f"{bucket}/{sub_bucket}/{content_id}" if should_spill else None
                for content_id in content_ids
            ],
            pa.string(),
        ),
        "content": pa.array(
            [
                hash_table.contents[content_id] if should_spill and is_kept else None
                for content_id, is_kept in zip(content_ids, keep_mask)
            ],
            pa.binary(),
        ),
    }
    yield from pa.table(
        dict(zip(metadata.column_names, metadata.columns)) | result_columns
    ).to_batches()


def query_exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring whitespace."""
    return exact_duplicates(read_table(spark, corpus_dir)).drop("row_key")
