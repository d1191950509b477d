"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved the same way as paths passed to Spark readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the resolved file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def file_count(self) -> int:
        return (
            self._files.getContentSummary(self._path).getFileCount()
            if self.exists()
            else 0
        )

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM, since one Py4J call per entry would take longer than the listing itself.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)[1:-1]
        parent = joined_paths and paths[0].getParent().toString().rstrip("/")
        return sorted(f",{joined_paths}".split(f",{parent}/")[1:])

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        """Create the folder, failing if it already exists."""
        if self.exists() or not self._files.mkdirs(self._path):
            raise FileExistsError(f"{self._path.toString()} is taken")

    def move_to(self, target: "Location") -> None:
        """Move the file to `target`, failing if the target already exists."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"{target._path.toString()} is taken")

    def remove(self) -> None:
        """Delete the file or folder recursively. Use only on paths created by this process."""
        if not self._files.delete(self._path, True) and self.exists():
            raise OSError(f"{self._path.toString()} could not be removed")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent` and delete it on exit."""
    folder = Location(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
    folder.make_folder()
    try:
        yield folder.uri()
    finally:
        folder._files.delete(folder._path, True)
