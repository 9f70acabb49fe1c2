"""Small-file I/O and directory listings on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession

from cubeloom.errors import StorageError


class HadoopFileSystem:
    """Wrapper for a path's Hadoop file system, using the session's credentials. Never deletes files."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, for use with other libraries."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def read_bytes(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small file atomically; raise ``StorageError`` if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory; the destination must not exist."""
        target = self._path(destination)
        if self._system.exists(target):
            raise StorageError(f"{destination} already exists")
        if not self._system.exists(target.getParent()):
            self._system.mkdirs(target.getParent())
        if not self._system.rename(self._path(source), target):
            raise StorageError(f"could not move {source} to {destination}")
