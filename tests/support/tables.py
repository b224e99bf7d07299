"""Helpers for building small test inputs from Python values. Columns omitted from a row are null."""

import gzip
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tracemill.sources.schemas import LogSchema

LINE_FIELDS = {"file_name": "string", "line_no": "bigint", "raw_line": "string"}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
}


def make_arrow_table(fields: Mapping[str, str], rows: Sequence) -> pa.Table:
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}),
    )


def frame(spark, schema: str, rows: Sequence):
    """Create a DataFrame from tuples or dicts and a schema such as ``"key int, value double"``."""
    return spark.createDataFrame(
        make_arrow_table(dict(field.split() for field in schema.split(",")), rows)
    )


def make_log_table(log: LogSchema, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table for a log, with ``seq`` defaulting to the input row order."""
    return make_arrow_table(
        log.stored_fields, [{"seq": seq, **row} for seq, row in enumerate(rows, 1)]
    )


def make_log_df(spark, log: LogSchema, rows: Sequence[dict]):
    return spark.createDataFrame(make_log_table(log, rows))


def write_log(directory: Path, log: LogSchema, rows: Sequence[dict]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_log_table(log, rows), directory / f"{log.name}.parquet")
    return str(directory / f"{log.name}.parquet")


def write_shards(directory: Path, shards: Mapping[str, Sequence[str]]) -> str:
    """Write each shard as a text file, gzipped if its name ends in ``.gz``."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in shards.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        (directory / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(directory)
