"""File system helpers for table storage, compatible with any file system that Spark can access."""

import uuid
from bisect import bisect_left
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def last_of(exists: Callable[[int], bool]) -> int:
    """Return the last number in a gapless 1-based sequence, or 0. Uses exponential search to avoid a full listing."""
    upper_bound = 1
    while exists(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda number: not exists(number),
        )
        - 1
    )


def get_modification_time(spark: SparkSession, uri: str) -> datetime:
    """Return a file's last modification time, given its URI as reported by Spark."""
    jvm = spark.sparkContext._jvm
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(getattr(jvm, "java.net.URI")(uri))
    status = path.getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()
    ).getFileStatus(path)
    return datetime.fromtimestamp(status.getModificationTime() / 1000, timezone.utc)


def file_starts_with(spark: SparkSession, uri: str, prefix: bytes) -> bool:
    """Check whether the file at a Spark-reported URI starts with `prefix` once decompressed, reading no further."""
    jvm = spark.sparkContext._jvm
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(getattr(jvm, "java.net.URI")(uri))
    codec_streams = getattr(
        jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
    )
    stream = codec_streams.createInputStream(
        spark.sparkContext._jsc.hadoopConfiguration(), path
    )
    try:
        return all(stream.read() == byte for byte in prefix)
    finally:
        stream.close()


class Folder:
    """A folder on a Hadoop-compatible file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        location = self._new_path(str(path))
        self._fs = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(location).toString()

    def _at(self, name: str):
        return self._new_path(self / name)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Check whether a file or folder with this name exists."""
        return self._fs.exists(self._at(name))

    def make(self, name: str) -> str:
        """Create a subfolder if it does not exist, and return its path."""
        if not self._fs.mkdirs(self._at(name)):
            raise OSError(f"cannot create {self / name}")
        return self / name

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match the glob pattern."""
        statuses = self._fs.globStatus(self._at(pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses
        )

    def count(self, pattern: str) -> int:
        """Count the paths that match the glob pattern."""
        return len(self._fs.globStatus(self._at(pattern)) or [])

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of all files under `name`."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a fully written file or folder. The destination must not exist."""
        if self.has(new_name):
            raise FileExistsError(self / new_name)
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(f"cannot rename {self / name} to {new_name}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only for scratch folders created by the current run."""
        self._fs.delete(self._new_path(self.path), True)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a small file non-atomically, in a folder that has no readers yet. The file must not exist."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically. The file must not exist."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.create(temp_name, text)
        self.rename(temp_name, name)
