"""Streaming binary file I/O on shared storage from within tasks, for formats that have no Spark data source."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from waybill.sources.files import Folder


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Return the folder at ``path``, which must be empty or missing to avoid mixing output from different runs."""
    folder = Folder(spark, path)
    if folder.names("*"):
        raise FileExistsError(f"{path} is not empty.")
    return folder


def _locate(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _locate(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file, and rename it to ``name`` on success.

    A failed task leaves only the temporary file. A task that runs twice overwrites its own output.
    """
    filesystem, folder = _locate(folder_uri)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder}/{name}")
