"""Locate tokenizer vocabulary files and broadcast them to the executors."""

from __future__ import annotations

import os
import posixpath

from pyspark import Broadcast
from pyspark.sql import SparkSession

from waybill.sources.files import Folder

_MAX_VOCABULARY_BYTES = 64 * 1024**2


def vocabulary_path(name: str) -> str:
    """Return the URI of a file in the local directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of a vocabulary, or set TOKENIZER_DIR to the folder that holds {name}."
        )
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast the contents of a vocabulary file so the executors do not need a local copy."""
    folder, name = posixpath.split(path)
    content = Folder(spark, folder or ".").read_bytes(name)
    if len(content) > _MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} has {len(content)} bytes, which is too large for a vocabulary."
        )
    return spark.sparkContext.broadcast(content)
