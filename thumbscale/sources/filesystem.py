"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names_from_last(self, pattern: str = "*") -> Iterator[str]:
        """Yield entry names matching a glob pattern in descending order, or nothing if the directory is missing.

        The directory is listed once, and names are fetched lazily from the JVM.
        """
        matches = self._system.globStatus(self._path.suffix("/" + pattern)) or []
        return (
            matches[index].getPath().getName()
            for index in reversed(range(len(matches)))
        )

    def create_file(self, text: str) -> None:
        stream = self._system.create(self._path, False)
        stream.writeBytes(text)
        stream.close()

    def rename_to(self, target: Location) -> None:
        """Move this path to ``target`` without overwriting. The target must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(target._path.toString())

    def create_temporary_folder(self) -> None:
        """Create a directory that is deleted when Spark exits. An existing path is rejected, so it is never deleted."""
        if self.exists() or not self._system.mkdirs(self._path):
            raise FileExistsError(self._path.toString())
        self._system.deleteOnExit(self._path)

    @contextmanager
    def short_lived_folder(self) -> Iterator[None]:
        """Like :meth:`create_temporary_folder`, but delete the directory as soon as the ``with`` block completes."""
        self.create_temporary_folder()
        yield
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
