"""Task-side streaming I/O on a shared file system, for formats that Spark has no writer for.

Works with any file system accessible to both Spark and Arrow. Each task attempt writes to a unique hidden file and
then renames it, so failed or retried attempts never expose partial files to readers.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from songpost.sources.files import Location

BUFFER_BYTES = 2**20


def create_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Create an output directory, which must not already exist, and return its URI for use in tasks."""
    location = Location(spark, output_dir)
    location.make_folder()
    return location.uri()


@contextmanager
def creating(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to `uri` if the context exits without an error."""
    filesystem, path = _resolve_uri(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".attempt-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


def read_file_buffer(uri: str) -> memoryview:
    """Return a file's contents as a buffer.

    Files on a mounted file system are memory-mapped and shared by all workers on a host. Remote files are downloaded.
    """
    filesystem, path = _resolve_uri(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as file:
        return memoryview(file.read_buffer())


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path. Hadoop omits percent-encoding and uses `s3a` for S3."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
