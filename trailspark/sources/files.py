"""Small-file operations using the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system for `root`: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the last glob match in sort order, or None, without fetching the other matches from the JVM."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        folder, _, name = path.rpartition("/")
        temp_path = self._path(f"{folder}/.{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"Another writer created {path} first.")

    def move(self, path: str, destination: str) -> None:
        """Move a file or directory to `destination`, which must not already exist."""
        self._system.mkdirs(self._path(destination).getParent())
        if self.exists(destination) or not self._system.rename(
            self._path(path), self._path(destination)
        ):
            raise OSError(f"Could not move {path} to {destination}.")

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)
