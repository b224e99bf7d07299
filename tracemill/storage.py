"""File system helpers built on the Hadoop FileSystem API, so they support any path Spark can read."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths of the files and directories matching a glob."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def find_first_data_file(
    spark: SparkSession, pattern: str
) -> tuple[str, tuple[str, ...]] | None:
    """Return the first file visible to Spark under a path or glob and the subdirectory names leading to it, or None."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)

    def search(statuses, subdirs: tuple[str, ...] | None):
        for status in statuses:
            path = status.getPath()
            if (
                path.getName().startswith(("_", "."))
                and path.getName() != hadoop_path.getName()
            ):
                continue
            if status.isFile():
                return path.toString(), subdirs or ()
            if result := search(
                fs.listStatus(path),
                () if subdirs is None else (*subdirs, path.getName()),
            ):
                return result
        return None

    return search(fs.globStatus(hadoop_path) or [], None)


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` bytes from the start of a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def to_uri_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded path as it appears in the URIs Spark reports."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def change_suffix(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the part files in a newly written directory so their suffix matches their format."""
    for path in glob_paths(spark, f"{directory}/part-*{old_suffix}"):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        if not fs.rename(
            hadoop_path,
            _get_fs_and_path(spark, path.removesuffix(old_suffix) + new_suffix)[1],
        ):
            raise OSError(f"cannot rename {path}")


class TemporaryFolder:
    """A uniquely named temporary directory, deleted by ``remove`` or on application exit. Its parent is left intact."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = f"{parent_dir.rstrip('/')}/tracemill-{uuid4().hex}"
        self._file_system, self._located = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._located)
        self._file_system.deleteOnExit(self._located)

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._located)
        self._file_system.delete(self._located, True)
