"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on the local file system, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = ".") -> bool:
        return self._system.exists(self._at(name))

    def has_match(self, pattern: str) -> bool:
        return bool(self._system.globStatus(self._at(pattern)))

    def names(self, subfolder: str) -> list[str]:
        """List the entry names in a subfolder, or return an empty list if it doesn't exist."""
        statuses = (
            self._system.listStatus(self._at(subfolder))
            if self.exists(subfolder)
            else ()
        )
        return [status.getPath().getName() for status in statuses]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raise FileExistsError if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._at(name)):
            self._system.delete(temp_path, False)
            raise FileExistsError(self / name)

    def _at(self, name: str):
        return self._hadoop_path(self / name)


class ManagedFolder(Folder):
    """A new, uniquely named folder under `parent`. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._system.delete(self._hadoop_path(self.path), True)
