"""Directory and small-file utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for `path`. PySpark has no public API for either."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file of a few kilobytes, such as a saved model."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_small_file(spark: SparkSession, path: str, content: str) -> None:
    """Write a new UTF-8 file to a staging path and rename it to `path` once complete."""
    staging_path = _hidden_sibling_path(path, "writing")
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content.encode())
    _rename(spark, staging_path, path)


@contextmanager
def output_folder(
    spark: SparkSession, path: str, replace: bool = False
) -> Iterator[str]:
    """Yield a staging path for output that is committed to `path` on success.

    Output is staged next to `path` and renamed when complete, so a failed job leaves `path`
    unchanged. Raises FileExistsError if `path` exists, unless `replace` is set, in which case
    the previous output is kept as a sibling backup named `_<name>.replaced-<id>`.
    """
    if not replace and exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    staging_path = _hidden_sibling_path(path, "writing")
    yield staging_path
    if replace and exists(spark, path):
        _rename(spark, path, _hidden_sibling_path(path, "replaced"))
    _rename(spark, staging_path, path)


class ScopedPathManager:
    """Allocates unique paths under a directory and deletes only the paths it allocated."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self._parent = parent.rstrip("/")
        self._paths: set[str] = set()

    def new(self, prefix: str, suffix: str = "") -> str:
        """Allocate and return a unique, unused path."""
        path = f"{self._parent}/{_unique_name(prefix)}{suffix}"
        self._paths.add(path)
        return path

    def new_temporary_folder(self, prefix: str) -> str:
        """Create an empty directory that is deleted when the application exits."""
        path = self.new(prefix)
        fs, hadoop_path = _get_fs_and_path(self._spark, path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    def remove_all_but(self, *keep: str) -> None:
        """Recursively delete all allocated paths except those in `keep`."""
        for path in self._paths.difference(keep):
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
        self._paths.intersection_update(keep)


def _unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def _hidden_sibling_path(path: str, purpose: str) -> str:
    """Return a unique sibling of `path`, prefixed with an underscore so Spark readers ignore it."""
    parent, sep, name = path.rstrip("/").rpartition("/")
    return parent + sep + _unique_name(f"_{name}.{purpose}")


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_fs_and_path(spark, source)
    target_path = _get_fs_and_path(spark, target)[1]
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")
