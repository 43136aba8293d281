"""Direct file I/O from Spark tasks, on storage shared by all executors."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from careledger.sources.files import list_names, qualify_path

BUFFER_BYTES = 1 << 20


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified path, or raise if it is not empty.

    This ensures that existing output is never deleted or mixed with new output.
    """
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return qualify_path(spark, folder)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if ":/" not in path:
        return LocalFileSystem(), os.path.abspath(path)
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


@contextmanager
def writing(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so a retried task overwrites its own earlier output."""
    filesystem, target = _resolve_filesystem(path)
    folder, _, name = target.rpartition("/")
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, target)


def open_input_file(path: str) -> pa.NativeFile:
    """Open a file for reading: memory-mapped on a local filesystem, otherwise as a buffered stream."""
    filesystem, source = _resolve_filesystem(path)
    if isinstance(filesystem, LocalFileSystem):
        return pa.memory_map(source)
    return filesystem.open_input_stream(
        source, compression=None, buffer_size=BUFFER_BYTES
    )
