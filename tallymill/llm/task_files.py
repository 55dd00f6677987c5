"""Binary files that tasks write and read themselves, on a shared disk, HDFS or an object store."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext

_BUFFER_BYTES = 1024 * 1024


def part_name(extension: str) -> str:
    """The name of the running task's file, which is the same for each of its attempts."""
    return f"part-{TaskContext.get().partitionId():07d}{extension}"


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file that gets its name only once it is complete.

    A lost attempt leaves at most a hidden draft, and a second attempt replaces the first one's
    file, so a folder never shows a row twice.
    """
    file_system, path = _resolve_filesystem(uri)
    folder, name = posixpath.split(path)
    draft = f"{folder}/_{name}.writing-{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=_BUFFER_BYTES
    ) as out:
        yield out
    file_system.move(draft, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, rest = uri.split(":", 1)
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
