"""Read and write small control files (commit records, stage markers) on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on the cluster's file system. Used only for metadata, never to read or write datasets."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically, so readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"another writer has created {self._path.toString()}")


class NewDirectory(SharedPath):
    """A newly created directory. Only these can be deleted, which protects existing data."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._system.mkdirs(self._path)

    def discard(self) -> None:
        self._system.delete(self._path, True)


class TempDirectory(NewDirectory):
    """A uniquely named temporary directory, deleted by `discard` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = f"scratch-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        super().discard()
        self._system.cancelDeleteOnExit(self._path)
