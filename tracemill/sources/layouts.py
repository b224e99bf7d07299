"""Detect the storage format and directory layout of a path. Unrecognised layouts raise an error."""

from enum import Enum
from typing import NamedTuple

from pyspark.sql import SparkSession

from tracemill.storage import read_first_bytes, find_first_data_file, path_exists

# Magic bytes for Parquet, and for the unsupported ORC and Avro formats.
_PARQUET_MAGIC = b"PAR1"
_UNSUPPORTED_MAGICS = (b"ORC", b"Obj\x01")


class UnknownLayoutError(ValueError):
    """Raised when a path has an unsupported file format or directory layout."""


class Format(Enum):
    PARQUET = "Parquet files"
    TABLE = "a versioned table"
    SHARDS = "text shards"


class Layout(NamedTuple):
    """A storage format and the subdirectories between the root path and its first data file."""

    format: Format
    folders: tuple[str, ...] = ()

    @property
    def partition_columns(self) -> list[str]:
        return [name.partition("=")[0] for name in self.folders if "=" in name]

    @property
    def reader_options(self) -> dict[str, bool]:
        """Enable recursive lookup for plain subdirectories, since Spark only discovers ``column=value`` partitions."""
        return {
            "recursiveFileLookup": bool(self.folders) and not self.partition_columns
        }


def detect_layout(spark: SparkSession, path: str) -> Layout:
    """Detect the layout from the first data file at any depth, falling back to the path suffix if there is none."""
    if path_exists(spark, f"{path}/version=*/write=*"):
        return Layout(Format.TABLE)
    first_file = find_first_data_file(spark, path)
    if first_file is None:
        return Layout(
            Format.PARQUET if path.rstrip("/").endswith(".parquet") else Format.SHARDS
        )
    file_path, folders = first_file
    magic = (
        _PARQUET_MAGIC
        if file_path.endswith(".parquet")
        else read_first_bytes(spark, file_path, len(_PARQUET_MAGIC))
    )
    layout = Layout(
        Format.PARQUET if magic == _PARQUET_MAGIC else Format.SHARDS, folders
    )
    if magic.startswith(_UNSUPPORTED_MAGICS):
        raise UnknownLayoutError(f"{file_path} is neither Parquet nor text")
    if folders and layout.format is Format.SHARDS:
        raise UnknownLayoutError(
            f"{path} has shards in folders of its own; name them with a glob such as {path}/*"
        )
    if 0 < len(layout.partition_columns) < len(folders):
        raise UnknownLayoutError(
            f"{path} mixes plain folders with those named column=value"
        )
    return layout
