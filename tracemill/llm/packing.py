"""Bin packing of documents into training sequences, splitting only those that exceed the sequence length.

Only the histogram of piece lengths is collected to the driver, where ``cutting_plan`` computes how many sequences
use each combination of lengths. The plan lists the slots for each length, and the n-th piece of a given length is
assigned to the n-th slot. Packing is therefore planned globally, while each task sees only its own partition.
"""

import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    flatten,
    floor,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tracemill.llm.arrays import split_batches_by_size, to_list_array
from tracemill.llm.corpus import doc_id, read_table, text_or_empty, with_offsets
from tracemill.llm.cutting_plan import Configuration, plan_bins
from tracemill.llm.tokenizing import TextEncoder
from tracemill.scratch import materialize, stored_rows

_CHUNK_BYTES = 2**23
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
    }
)


def default_tokenizer_path() -> str:
    """Return the byte-level BPE tokenizer path, resolved from the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
    with_ids: bool = False,
) -> DataFrame:
    """Pack each document's tokens, plus ``end_id``, into as few sequences of ``capacity`` as the solver can find.

    Longer documents are split into full-length pieces, with the remainder in the first piece. Returns one
    row per piece: ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document, ``length``,
    ``ids_crc32`` (CRC-32 of the token ids as little-endian 32-bit integers), ``sequence_id`` and its ``offset``
    in that sequence, contiguous from 0. ``with_ids`` adds the token ``ids`` required by ``assemble_sequences``.

    A null or empty text produces one piece containing only ``end_id``. Null document ids are packed normally,
    and rows are not deduplicated. Empty input returns no rows. Pieces of equal length are assigned to slots
    in hash order, so the result is deterministic. Other columns are ignored.
    """
    split_fn = partial(
        _tokenize_and_split,
        TextEncoder(tokenizer_path or default_tokenizer_path()),
        capacity,
        end_id,
        with_ids,
    )
    schema = (
        _PIECE_SCHEMA.append(pa.field("ids", pa.list_(pa.int32())))
        if with_ids
        else _PIECE_SCHEMA
    )
    pieces_df = documents.select(doc_id(), text_or_empty()).mapInArrow(
        split_fn, from_arrow_schema(schema)
    )
    pieces_df = materialize(pieces_df)

    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces_df.groupBy("length").count().collect():
        length_counts[length] = count
    ranked_df = with_offsets(
        pieces_df,
        "length",
        ["doc_id", "piece", "ids_crc32"],
        lit(1),
        stored_rows(pieces_df),
    )
    # Safe to broadcast: one row per configuration and length, bounded by the capacity and the solver's step count.
    slots_df = broadcast(
        documents.sparkSession.createDataFrame(_slots(plan_bins(length_counts)))
    )
    slot_idx = col("offset") - col("first_rank")
    assigned_df = ranked_df.join(slots_df, "length").where(
        slot_idx.between(0, col("slots") - 1)
    )
    return assigned_df.select(
        *pieces_df.columns,
        (col("first_sequence") + floor(slot_idx / col("per_sequence"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot_idx % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return the token ``ids`` and piece start ``offsets`` per ``sequence_id``. Requires pieces packed ``with_ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return pieces_df.groupBy("sequence_id").agg(
        flatten(sorted_pieces.ids).alias("ids"), sorted_pieces.offset.alias("offsets")
    )


def _tokenize_and_split(
    encoder: TextEncoder,
    capacity: int,
    end_id: int,
    with_ids: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    end_token = np.array([end_id], np.uint32)
    for chunk in split_batches_by_size(batches, _CHUNK_BYTES):
        piece_metadata, piece_tokens = [], []
        for row_idx, ids in enumerate(encoder.encode(chunk["text"])):
            ids = np.concatenate([ids, end_token], dtype="<u4")
            start = 0
            for piece_idx, stop in enumerate(
                range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            ):
                piece_tokens.append(ids[start:stop])
                piece_metadata.append(
                    (
                        row_idx,
                        piece_idx,
                        start,
                        stop - start,
                        zlib.crc32(piece_tokens[-1]),
                    )
                )
                start = stop
        row_indices, *metadata_columns = zip(*piece_metadata)
        pieces = pa.record_batch(
            [chunk["doc_id"].take(list(row_indices)), *metadata_columns],
            schema=_PIECE_SCHEMA,
        )
        yield (
            pieces.append_column("ids", to_list_array(piece_tokens, np.int32))
            if with_ids
            else pieces
        )


def _slots(bins: Counter[Configuration]) -> pa.Table:
    """Return one row per configuration and length, with its range of piece ranks and the position of its first slot."""
    rows = []
    next_rank_by_length = Counter()
    first_sequence = 0
    for configuration, n_sequences in bins.items():
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            rows.append(
                (
                    length,
                    next_rank_by_length[length],
                    n_sequences * per_sequence,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank_by_length[length] += n_sequences * per_sequence
            offset += length * per_sequence
        first_sequence += n_sequences
    column_names = [
        "length",
        "first_rank",
        "slots",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T.copy()),
        column_names,
    )


def query_packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the position of each piece."""
    return pack_documents(read_table(spark, corpus_dir))
