"""Read and write Zstandard-compressed WARC archives, one task per archive."""

import base64
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha1, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from tracemill.functions.columns import named
from tracemill.llm.warc_format import (
    EMPTY_SKIPPABLE_FRAME,
    DamagedArchive,
    build_dictionary_frame,
    read_records,
    serialize_record,
)
from tracemill.operators.skew import skew_aware_join
from tracemill.storage import change_suffix

SUFFIX = ".warc.zst"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BATCH_BYTES = 2**22
_DICTIONARY_BYTES = 2**15
_TRAINING_BYTES = 2**20

_FRAMES_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_COLUMN_TO_HEADER = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
}


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 2**28,
    streamed_from_bytes: int = 2**26,
) -> DataFrame:
    """Read the ``.warc.zst`` files under a path or glob into a DataFrame with one row per record.

    The columns are ``archive``, the frame ``offset``, ``headers`` keyed by lowercase name, ``payload``
    (null for revisit records), ``error``, ``record_type``, ``record_id``, ``target_uri`` and ``refers_to``.
    Checksums, the version, required headers, lengths and digests are validated. A record that is invalid
    or exceeds ``max_record_bytes`` raises ``DamagedArchive``; if ``strict`` is false, it is returned as a
    row with ``error`` set instead. Empty files and directories produce no rows.

    Spark loads smaller files fully into memory. Files of at least ``streamed_from_bytes`` are streamed
    through Arrow's file systems, so memory usage does not depend on archive size.
    """
    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    is_large = col("length") >= streamed_from_bytes
    archive_path = col("_metadata.file_path")
    small_files = files.where(~is_large)
    large_files = files.where(is_large)
    archives = small_files.select(archive_path, "content").union(
        large_files.select(archive_path, lit(None))
    )
    records = archives.mapInArrow(
        partial(_read, strict, max_record_bytes), from_arrow_schema(_FRAMES_SCHEMA)
    )
    return records.select(
        "*",
        *named(
            {
                column: col("headers")[field]
                for column, field in _COLUMN_TO_HEADER.items()
            }
        ),
    )


def _read(
    strict: bool, max_record_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive_path, content in chain.from_iterable(
        zip(batch[0].to_pylist(), batch[1]) for batch in batches
    ):
        with (
            io.BytesIO(content.as_py())
            if content.is_valid
            else _open_archive(archive_path)
        ) as stream:
            for record in read_records(stream, max_record_bytes):
                if strict and record.error:
                    raise DamagedArchive(
                        f"{archive_path} at byte {record.offset}: {record.error}"
                    )
                rows.append({"archive": archive_path, **record._asdict()})
                buffered_bytes += 1024 + len(record.payload or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _FRAMES_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _FRAMES_SCHEMA)


def _open_archive(uri: str) -> io.BufferedReader:
    file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return io.BufferedReader(file_system.open_input_file(path), _BATCH_BYTES)


def write_archives(
    pages: DataFrame,
    path: str,
    min_dedup_bytes: int = 1000,
    fetched_at: datetime | None = None,
) -> None:
    """Write each ``page_id``, ``url``, ``html`` row as a WARC record to a new directory, one archive per partition.

    Identical payloads of at least ``min_dedup_bytes`` are deduplicated: the page with the largest id is stored
    as a response and the rest as revisit records referring to it. The ``Page-ID`` header holds the page id. Each
    archive starts with a compression dictionary trained on its first records, unless there are too few to train on.

    Null html becomes an empty payload and a null url becomes ``about:blank``. Null ids sort lowest.
    Rows tied for the largest id are all responses and share a record id. Empty input produces no records.
    Pages are never split across records, and other columns are ignored.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    pages = pages.withColumn("digest", unhex(sha1("payload")))
    originals = (
        pages.where(length("payload") >= min_dedup_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("copies"))
        .where("copies > 1")
    )
    date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    joined_df = skew_aware_join(
        pages, originals.drop("copies"), ["digest"], "left", like=pages
    )
    frames = joined_df.mapInArrow(partial(_compress_batches, date), "frame binary")
    # Spark has no binary sink, but its text sink writes bytes unchanged and commits them safely on any file
    # system. It requires a line separator, so use an empty skippable frame, which all readers ignore.
    frames.select(col("frame").cast("string")).write.options(maxRecordsPerFile=0).text(
        path, compression="none", lineSep=EMPTY_SKIPPABLE_FRAME.decode()
    )
    change_suffix(pages.sparkSession, path, ".txt", SUFFIX)


def _compress_batches(
    date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for i in range(0, len(batch), 64)
        for page in batch.slice(i, 64).to_pylist()
    )
    records = map(partial(_serialize_page, date), pages)
    compressor = None
    while chunk := _take_records(records, _TRAINING_BYTES):
        frames = []
        if compressor is None:
            dictionary = _train_dictionary(chunk)
            frames += [build_dictionary_frame(dictionary)] if dictionary else []
            compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, write_checksum=True
            )
        yield pa.record_batch({"frame": [*frames, *map(compressor.compress, chunk)]})


def _take_records(records: Iterator[bytes], byte_budget: int) -> list[bytes]:
    chunk = []
    while byte_budget > 0 and (record := next(records, None)):
        chunk.append(record)
        byte_budget -= len(record)
    return chunk


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, records, k=1024, d=8)
    except zstandard.ZstdError:
        return None


def _serialize_page(date: str, page: dict) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        name = f"page:{page_id}:{page['digest'].hex()}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    is_revisit = page["original_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(page["original_id"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    return serialize_record(
        headers,
        f"{http_header}\r\n\r\n".encode() + (b"" if is_revisit else page["payload"]),
    )
