"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop file system. All ``name`` arguments are relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._new_path(root)
        self._file_system = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._file_system.makeQualified(root_path).toString()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._at(name))

    def children(self, name: str) -> list[str]:
        """List the names in a subfolder, excluding those that Spark's readers treat as hidden."""
        if not self.exists(name):
            return []
        statuses = self._file_system.listStatus(self._at(name))
        names = (status.getPath().getName() for status in statuses)
        return sorted(child for child in names if not child.startswith((".", "_")))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._file_system.getContentSummary(self._at(name)).getLength()

    def remove(self, name: str) -> None:
        self._file_system.delete(self._at(name), True)

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def require_empty(self) -> None:
        """Raise ``FileExistsError`` if the folder contains any non-hidden entries."""
        if self.children(""):
            raise FileExistsError(self.root)

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically; raise ``FileExistsError`` if it already exists."""
        target = self._at(name)
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._file_system.exists(target) or not self._file_system.rename(
            temp_path, target
        ):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(self.path(name))

    def _at(self, name: str):
        return self._new_path(self.path(name))
