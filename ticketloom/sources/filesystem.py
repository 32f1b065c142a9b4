"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or the local disk. This class never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str) -> str:
        """Return the full path of a child entry."""
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether a folder or file exists at the path."""
        return self._files.exists(self._hadoop_path(self.path))

    def is_folder(self) -> bool:
        """Return whether the path exists and is a folder."""
        return self._files.isDirectory(self._hadoop_path(self.path))

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def uri(self) -> str:
        """Return the folder's fully qualified, percent-encoded URI, which resolves the same way on every node."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern, or an empty list if the folder is missing."""
        escaped_root = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)
        matches = (
            self._files.globStatus(self._hadoop_path(f"{escaped_root}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_bytes(self, name: str, limit: int) -> bytes:
        """Read up to ``limit`` bytes from the start of a file."""
        stream = self._files.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readNBytes(limit))
        finally:
            stream.close()

    def create_file(self, name: str, text: str) -> None:
        """Create a small text file. Fails if the file already exists."""
        stream = self._files.create(self._hadoop_path(self.child(name)), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class WorkingFolder(Folder):
    """A temporary folder for intermediate results, deleted on ``release`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._hadoop_path(self.path))
        self._files.deleteOnExit(self._hadoop_path(self.path))

    def release(self) -> None:
        """Delete the folder immediately. It must not be read afterwards."""
        self._files.cancelDeleteOnExit(self._hadoop_path(self.path))
        self._files.delete(self._hadoop_path(self.path), True)

    def release_wave(self, wave: int) -> None:
        """Delete one ``wave`` partition of the table stored in this folder."""
        self._files.delete(self._hadoop_path(self.child(f"wave={wave:d}")), True)
