"""Read and write small metadata files on any file system in Spark's Hadoop configuration."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper that resolves paths relative to a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the root URI, including its scheme, so it resolves identically on every node."""
        return (
            self._system.makeQualified(self._hadoop_path(self.root))
            .toUri()
            .toASCIIString()
        )

    def qualified(self) -> str:
        """Return the fully qualified root path; the catalog resolves relative paths differently."""
        return self._system.makeQualified(self._hadoop_path(self.root)).toString()

    def children(self, path: str) -> list[str]:
        """Return the sorted non-hidden names in ``path``, or an empty list if it does not exist."""
        folder = self._locate(path)
        if not self._system.exists(folder):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(folder)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_match(self, pattern: str) -> str | None:
        """Return the last glob match by name, without fetching every match from the JVM."""
        matches = self._system.globStatus(self._locate(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        """Return the content of a UTF-8 file."""
        stream = self._system.open(self._locate(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file; fail if the target exists."""
        target = self._locate(path)
        temp_path = self._hadoop_path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise FileExistsError(f"{self.root}/{path} already exists")

    def _locate(self, path: str):
        return self._hadoop_path(f"{self.root}/{path}")
