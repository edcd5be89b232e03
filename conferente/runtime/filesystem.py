"""Driver-side file operations for any Hadoop-compatible file system. None runs a Spark job."""

from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file, but the local file system overwrites it.
_rename_lock = Lock()


class HadoopPath:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        """Return the number of files under the directory, recursively."""
        return self._fs.getContentSummary(self._path).getFileCount()

    def matches(self) -> list[str]:
        """Expand the path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or ()
        ]

    def last_match(self) -> str | None:
        """Return the last glob match in name order, without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._path)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> "OwnPath | None":
        """Atomically create a file containing `text`. Return None if it already exists."""
        temp_path = self._to_path(self._path.getParent(), f".{uuid4().hex}.tmp")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _rename_lock:
            if not self.exists() and self._fs.rename(temp_path, self._path):
                return OwnPath(self._spark, self.uri)
        self._fs.delete(temp_path, False)
        if not self.exists():
            raise OSError(f"could not create {self.uri}")
        return None


class OwnPath(HadoopPath):
    """A path created by this process. Only these paths can be deleted."""

    def remove(self) -> None:
        """Delete the path recursively. Idempotent."""
        self._fs.delete(self._path, True)


class UniqueFolder(OwnPath):
    """A directory with a unique random name, created on first write."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove_at_exit(self) -> None:
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
