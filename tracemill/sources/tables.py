"""Versioned Parquet tables that let a job be interrupted at any point and safely rerun.

Every write goes to a new directory, ``version=N/write=KIND-ATTEMPT``, and is committed once Spark adds its
``_SUCCESS`` marker. Readers skip uncommitted directories, and a committed version is never
written twice. Files are never overwritten or deleted. A table has a single writer at a time, with consecutive
version numbers. An empty marker directory, ``_kind=...``, tells readers how to merge the versions.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from tracemill.operators.keyed import (
    last_per_key,
    create_literal_df,
    max_per_key,
    union_by_name,
)
from tracemill.sources.layouts import UnknownLayoutError
from tracemill.sources.lines import stream_parquet
from tracemill.sources.sinks import SUCCESS_MARKER_OPTIONS
from tracemill.storage import path_exists, make_folder, glob_paths

_COMMITTED_WRITE_PATTERN = re.compile(
    r"(?P<folder>.*/version=(?P<version>\d+)/write=(?P<kind>\w+)-\d+)/_SUCCESS"
)
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}

# A write contains one version's changes, a full snapshot, or all changes since a given version.
_KIND_CHANGES = "changes"
_KIND_FULL = "whole"
_KIND_SINCE = "since"


class _Commit(NamedTuple):
    """A committed directory covering versions ``first`` through ``version``."""

    version: int
    first: int
    folder: str


class AppendTable:
    """A table containing the union of the rows from all its versions.

    If ``schema`` is omitted, it is taken from the committed DataFrame or inferred from the files.
    Files are sorted by ``keys``, so selective key lookups can skip most Parquet pages.
    """

    kind = "append"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if schema else None
        self.keys = list(keys)
        self._known: frozenset[_Commit] = frozenset()

    def exists(self, before: int | None = None) -> bool:
        """Return whether any version is committed, considering only versions below ``before`` if given."""
        return bool(self._writes(before))

    def has_version(self, version: int) -> bool:
        """Return whether the given version is committed."""
        return any(commit.version == version for commit in self._writes())

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Commit ``df`` as the next version, or as ``version`` unless it already exists.

        Returns the version's stored rows. Streaming jobs pass their batch ID, which makes
        batch replays idempotent.
        """
        self.schema = self.schema or df.schema
        commits = self._writes()
        if version is None:
            version = commits[-1].version + 1 if commits else 0
        committed_dirs = [
            commit.folder
            for commit in commits
            if commit.first == commit.version == version
        ]
        return self._scan(
            committed_dirs[:1] or [self._write(df, version, _KIND_CHANGES)]
        ).drop("version")

    def rewrite(self, df: DataFrame) -> None:
        """Commit ``df`` as a new full snapshot that supersedes all earlier versions."""
        self._write(df, self._writes()[-1].version + 1, _KIND_FULL)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self._read([commit.folder for commit in self._current(before)])

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream appended rows, skipping files left by writes that were interrupted before this call."""
        commits = self._writes()
        changes_glob = f"{self.path}/version=*/write={_KIND_CHANGES}-*"
        version_by_dir = {
            commit.folder: commit.version
            for commit in commits
            if commit.first == commit.version
        }
        if self.kind != AppendTable.kind or {
            commit.version for commit in commits
        } - set(version_by_dir.values()):
            raise UnknownLayoutError(
                f"{self.path} changes in other ways than by appending, so no stream can follow it"
            )
        df = stream_parquet(self.spark, changes_glob, self.schema, files_per_batch)
        for directory in set(glob_paths(self.spark, changes_glob)) - set(
            version_by_dir
        ):
            suffix_match = re.search(r"/version=(\d+)/[^/]+$", directory)
            if int(suffix_match[1]) in version_by_dir.values():
                df = df.filter(
                    ~col("_metadata.file_path").contains(f"{suffix_match[0]}/")
                )
            elif path_exists(self.spark, f"{directory}/part-*"):
                raise UnknownLayoutError(
                    f"{directory} is not finished; complete that write before streaming the table"
                )
        return df

    def compact(self, since: int = 0) -> None:
        """Compact versions from ``since`` onward into one commit, so readers need not open each version."""
        commits = [commit for commit in self._current() if commit.first >= since]
        if len(commits) > 1:
            df = (
                self._merge([commit.folder for commit in commits]).drop("version")
                if since
                else self.read()
            )
            df = (
                df.repartitionByRange(*dict.fromkeys([*self.keys, *df.columns]))
                if self.keys
                else df
            )
            self._write(
                df,
                commits[-1].version,
                f"{_KIND_SINCE}{commits[0].first}" if since else _KIND_FULL,
            )

    def _read(self, directories: list[str]) -> DataFrame:
        if directories:
            return self._combine(directories).drop("version")
        if self.schema is None:
            raise FileNotFoundError(f"no finished version under {self.path}")
        return create_literal_df(self.spark, [], self.schema)

    def _combine(self, directories: list[str]) -> DataFrame:
        """Reconstruct the table state from the given commit directories."""
        return self._scan(directories)

    def _merge(self, directories: list[str]) -> DataFrame:
        """Merge the given commits into one change set with the same effect on earlier versions."""
        return self._combine(directories)

    def _current(self, before: int | None = None) -> list[_Commit]:
        """Return the minimal set of commits covering all versions, oldest first."""
        selected = []
        for commit in sorted(
            self._writes(before), key=lambda commit: (-commit.version, commit.first)
        ):
            if not selected or commit.version < selected[-1].first:
                selected.append(commit)
        return selected[::-1]

    def _writes(self, before: int | None = None) -> list[_Commit]:
        """Return sorted commits. After one full listing, only the latest known version and later ones are checked."""
        if self._known:
            version = max(self._known).version
            while self._look_at(version):
                version += 1
        else:
            self._look_at("*")
        return sorted(
            commit
            for commit in self._known
            if before is None or commit.version < before
        )

    def _look_at(self, version: int | str) -> bool:
        markers = glob_paths(
            self.spark, f"{self.path}/version={version}/write=*/_SUCCESS"
        )
        for match in filter(None, map(_COMMITTED_WRITE_PATTERN.fullmatch, markers)):
            first_version = {_KIND_CHANGES: match["version"], _KIND_FULL: 0}.get(
                match["kind"], match["kind"].removeprefix(_KIND_SINCE)
            )
            self._known |= {
                _Commit(int(match["version"]), int(first_version), match["folder"])
            }
        return bool(markers)

    def _write(self, df: DataFrame, version: int, kind: str) -> str:
        make_folder(
            self.spark, f"{self.path}/_kind={'+'.join([self.kind, *self.keys])}"
        )
        prefix = f"{self.path}/version={version}/write={kind}"
        attempt_ids = [
            int(directory.rpartition("-")[2])
            for directory in glob_paths(self.spark, f"{prefix}-*")
        ]
        directory = f"{prefix}-{max(attempt_ids, default=0) + 1}"
        self._save(df, directory)
        self._look_at(version)
        return directory

    def _save(self, df: DataFrame, directory: str) -> None:
        writer = (
            df.sortWithinPartitions(*self.keys).write.options(**_SMALL_PAGE_OPTIONS)
            if self.keys
            else df.write
        )
        writer.options(**SUCCESS_MARKER_OPTIONS).parquet(directory)

    def _scan(self, directories: list[str]) -> DataFrame:
        df = self.spark.read.load(
            directories, format="parquet", schema=self.schema, basePath=self.path
        )
        return df.drop("write")


class BucketedTable(AppendTable):
    """An append table that is hash-partitioned by key into bucket directories."""

    kind = "bucketed"
    bucket_count = 32

    def bucket(self) -> Column:
        """Return an expression that computes the bucket ID from a row's keys."""
        return pmod(xxhash64(*self.keys), lit(self.bucket_count))

    def read_buckets(
        self, buckets: Sequence[int], before: int | None = None
    ) -> DataFrame:
        """Read only the given buckets, without listing or opening the others."""
        bucket_glob = f"bucket={{{','.join(map(str, buckets))}}}"
        commits = self._current(before)
        return self._read(
            [
                directory
                for commit in commits
                for directory in glob_paths(
                    self.spark, f"{commit.folder}/{bucket_glob}"
                )
            ]
        )

    def _save(self, df: DataFrame, directory: str) -> None:
        sorted_df = df.withColumn("bucket", self.bucket()).sortWithinPartitions(
            "bucket", *self.keys
        )
        sorted_df.write.options(
            **SUCCESS_MARKER_OPTIONS, **_SMALL_PAGE_OPTIONS
        ).parquet(directory, partitionBy="bucket")

    def _scan(self, directories: list[str]) -> DataFrame:
        return super()._scan(directories).drop("bucket")


class SnapshotTable(AppendTable):
    """A table where each version is a full snapshot that replaces the previous one."""

    kind = "snapshot"

    def _combine(self, directories: list[str]) -> DataFrame:
        return self._scan(directories[-1:])


class KeyedTable(AppendTable):
    """A table with one row per key. Each version stores only the rows it upserts.

    A row whose non-key columns are all null is a tombstone that deletes the key.
    """

    kind = "keyed"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
    ):
        super().__init__(spark, path, schema, keys)

    def changes_between(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the upserts and tombstones that turn ``old_df`` into ``new_df``, omitting unchanged rows."""
        value_struct = struct(
            *[name for name in new_df.columns if name not in self.keys]
        )
        combined_df = union_by_name(
            old_df.select(*self.keys, value_struct.alias("old")),
            new_df.select(*self.keys, value_struct.alias("new")),
        )
        return (
            max_per_key(combined_df, self.keys)
            .filter("NOT old <=> new")
            .select(*self.keys, "new.*")
        )

    def _combine(self, directories: list[str]) -> DataFrame:
        df = self._merge(directories)
        return df.dropna(
            how="all", subset=[name for name in df.columns if name not in self.keys]
        )

    def _merge(self, directories: list[str]) -> DataFrame:
        df = self._scan(directories)
        columns = df.drop("version").columns
        if len(directories) > 1:
            df = last_per_key(
                df,
                self.keys,
                ["version"],
                [name for name in columns if name not in self.keys],
            )
        return df.select(*columns)


class PartitionedTable(AppendTable):
    """A table partitioned by an integer column.

    Each version overwrites only the partitions it has rows for, plus those in ``rewriting`` even if empty.
    """

    kind = "partitioned"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column: str,
        schema: str | None,
        rewriting: Sequence[int] = (),
    ):
        super().__init__(spark, path, schema, [column])
        self.column = column
        self.rewriting = rewriting

    def _save(self, df: DataFrame, directory: str) -> None:
        for partition_value in self.rewriting:
            make_folder(self.spark, f"{directory}/{self.column}={partition_value}")
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            directory, mode="append", partitionBy=self.column
        )

    def _combine(self, directories: list[str]) -> DataFrame:
        latest_partitions = {
            partition_dir.rpartition("/")[2]: partition_dir
            for directory in directories
            for partition_dir in glob_paths(self.spark, f"{directory}/{self.column}=*")
        }
        df = self._scan(list(latest_partitions.values()) or directories)
        return df.select(*self.schema.names) if self.schema else df


def open_table(
    spark: SparkSession, path: str, schema: str | None = None
) -> AppendTable:
    """Open the table at ``path`` using the table type recorded in its ``_kind`` marker."""
    markers = [
        marker.rpartition("=")[2].split("+")
        for marker in glob_paths(spark, f"{path}/_kind=*")
    ]
    match markers:
        case [[PartitionedTable.kind, column]]:
            return PartitionedTable(spark, path, column, schema)
        case [[kind, *keys]]:
            for table_cls in (AppendTable, BucketedTable, SnapshotTable, KeyedTable):
                if table_cls.kind == kind:
                    return table_cls(spark, path, schema=schema, keys=keys)
    raise UnknownLayoutError(f"{path} has versions but does not say how they combine")
