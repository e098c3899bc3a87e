"""List directories and read and write small control files on any file system available to the Spark session."""

from __future__ import annotations

import io
import json
import re
import uuid
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class DirectoryEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


class _HadoopInputStream(io.RawIOBase):
    """A file-like wrapper around a Hadoop input stream."""

    def __init__(self, stream: Any) -> None:
        self._stream = stream

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        return bytes(
            self._stream.readAllBytes() if size < 0 else self._stream.readNBytes(size)
        )

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()


class StoragePath:
    """A path on HDFS, an object store or a local disk, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme, as it appears in Spark's file listings."""
        return self._files.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The absolute path as a percent-encoded URI, for libraries other than Hadoop."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def entries(self) -> list[DirectoryEntry]:
        """Return this directory's entries sorted by name, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        children = self._files.listStatus(self._path)
        return sorted(
            DirectoryEntry(child.getPath().getName(), child.isDirectory())
            for child in children
        )

    def open(self) -> io.RawIOBase:
        """Open this file for binary reading."""
        return _HadoopInputStream(self._files.open(self._path))

    def read_bytes(self, limit: int = -1) -> bytes:
        """Read a small file in full, or the first ``limit`` bytes of any file."""
        with self.open() as stream:
            return stream.read(limit)

    def read_json(self) -> Any:
        """Read a JSON file written by :meth:`write_json`."""
        return json.loads(self.read_bytes())

    def write_json(self, value: Any) -> OwnedPath:
        """Create a JSON file atomically, so that readers never see a partial write."""
        parent, sep, name = self.path.rpartition("/")
        temp_path = StoragePath(self.spark, f"{parent}{sep}.{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(bytearray(json.dumps(value).encode()))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path._path, self._path):
            raise FileExistsError(f"{self.path} was written by another job")
        return OwnedPath(self.spark, self.path)

    def new_folder(self, label: str) -> OwnedPath:
        """Create a uniquely named subdirectory."""
        directory = OwnedPath(self.spark, f"{self.path}/{label}-{uuid.uuid4().hex}")
        self._files.mkdirs(directory._path)
        return directory


class OwnedPath(StoragePath):
    """A file or directory created by this run. Only these paths can be deleted through this module."""

    def remove(self) -> None:
        """Delete this path recursively."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark this path for deletion when the Spark application exits."""
        self._files.deleteOnExit(self._path)
