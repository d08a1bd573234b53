"""File utilities for any file system accessible through the session's Hadoop configuration."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or, in local mode, the local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def qualified(self) -> str:
        """Return the absolute path with its scheme, matching how Spark reports file paths."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries in this folder that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def count(self, pattern: str) -> int:
        """Count the entries in this folder that match a glob pattern."""
        return len(self._glob(pattern))

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder_with(self, name: str, text: str) -> bool:
        """Atomically create this folder with one small file. Return False on a write conflict.

        Renaming a file could overwrite a concurrent writer's file. Renaming a folder is safe: if
        the destination already exists, the source is moved inside it.
        """
        staging_path = SharedPath(self._spark, f"{self}.{uuid4().hex}")
        stream = self._fs.create((staging_path / name)._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._fs.rename(staging_path._path, self._path)
        return (self / name).read_text() == text

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Yield a unique subfolder path and delete the subfolder on exit."""
        subfolder = self / f"{prefix}-{uuid4().hex}"
        try:
            yield str(subfolder)
        finally:
            self._fs.delete(subfolder._path, True)

    def _glob(self, pattern: str):
        return self._fs.globStatus((self / pattern)._path) or []
