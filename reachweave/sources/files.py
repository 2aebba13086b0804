"""Directory operations on any Hadoop-compatible file system (HDFS, object storage, local disk)."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def count_files(self, directory: str) -> int:
        return self._hadoop.getContentSummary(self._path(directory)).getFileCount()

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        self._hadoop.mkdirs(self._path(target).getParent())
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)


class ScratchFolder(FileSystem):
    """A uniquely named temporary directory under `parent`. The library deletes files only in these.

    It is deleted on close, or otherwise when the Spark application exits.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.root = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._handed_out: set[str] = set()

    def new_path(self) -> str:
        if not self._handed_out:
            self._hadoop.mkdirs(self._path(self.root))
            self._hadoop.deleteOnExit(self._path(self.root))
        path = f"{self.root}/{uuid4().hex}"
        self._handed_out.add(path)
        return path

    def discard(self, path: str) -> None:
        """Delete a path allocated by `new_path`; ignore any other path."""
        if path in self._handed_out:
            self._hadoop.delete(self._path(path), True)

    def keep(self) -> None:
        """Cancel delete-on-exit so the directory outlives the application."""
        self._hadoop.cancelDeleteOnExit(self._path(self.root))

    def close(self) -> None:
        self._hadoop.delete(self._path(self.root), True)
        self._hadoop.cancelDeleteOnExit(self._path(self.root))
