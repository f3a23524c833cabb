"""Small-file I/O on any file system Spark supports: HDFS, object stores or local disk."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def full_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._fs.makeQualified(self._location).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self / name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def stamps(self) -> list[tuple[str, int, int]]:
        """Return the name, total size in bytes and modification time of each entry."""
        return sorted(
            (
                entry.getPath().getName(),
                self._fs.getContentSummary(entry.getPath()).getLength(),
                entry.getModificationTime(),
            )
            for entry in self._entries()
        )

    def create(self) -> None:
        self._fs.mkdirs(self._location)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically, so readers never see partial content."""
        temp_path = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._hadoop_path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.receive(temp_path, name)

    def receive(self, source_path: str, name: str) -> None:
        """Move ``source_path`` into this directory with a single rename, never overwriting an existing entry."""
        if self.has(name) or not self._fs.rename(
            self._hadoop_path(source_path), self._hadoop_path(self / name)
        ):
            raise FileExistsError(self / name)

    def _entries(self) -> list:
        return (
            list(self._fs.listStatus(self._location))
            if self._fs.exists(self._location)
            else []
        )


class ManagedFolder(Folder):
    """A new, uniquely named directory. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        super().__init__(spark, f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._location)
        self._fs.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._location)
