"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path``, ``length`` and ``modified_micros`` of each input file of ``df`` without opening it."""
    listing = df.sparkSession.read.format("binaryFile").load(
        [unquote(uri) for uri in df.inputFiles()]
    )
    return listing.select(
        "path", "length", F.unix_micros("modificationTime").alias("modified_micros")
    )


class Folder:
    """A folder on any of the session's file systems. Names and patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _locate(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the scheme, for use on any executor."""
        return (
            self._system.makeQualified(self._path_class(self.path))
            .toUri()
            .toASCIIString()
        )

    def has(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._system.exists(self._locate(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base name of each path matching a glob pattern, in path order."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._locate(pattern)) or []
        ]

    def stamp(self, name: str) -> str:
        """Return a fingerprint that changes when the file, or the set of files in the folder, changes."""
        path = self._locate(name)
        summary = self._system.getContentSummary(path)
        modified_at = self._system.getFileStatus(path).getModificationTime()
        return f"{self.path}/{name}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"

    def read_bytes(self, name: str) -> bytes:
        """Read a small file as bytes."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(name).decode()

    def create_text(self, name: str, text: str) -> None:
        """Like :meth:`create_bytes`, for UTF-8 text."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Never overwrites an existing file."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        final_path = self._locate(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._system.exists(final_path) or not self._system.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer.")

    def remove(self) -> None:
        """Delete the folder recursively. Use only for scratch folders created by this run."""
        self._system.delete(self._path_class(self.path), True)
