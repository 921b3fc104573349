"""Running this package's numpy and Arrow code in Spark tasks, on pieces of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.session import application_folder
from waybill.sources.files import Folder

# Working arrays take some tens of bytes per byte of text, so this bounds a worker's memory. No value is ever cut.
_CHUNK_SIZE = 1 << 20
# Spark's default batches of 64 MB would make up most of a worker's memory.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

_distributed_to: set[str] = set()
_distribution_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ready the session to run this package in tasks. A batch size that its owner has chosen is left alone."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    with _distribution_lock:
        _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, including those that join later."""
    context = spark.sparkContext
    package = Path(__file__).parents[1]
    # A package that is not a folder came in an archive given to spark-submit, which the executors have too.
    if context.applicationId in _distributed_to or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(
        content, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    folder = Folder(spark, application_folder(spark))
    if not folder.has("waybill.zip"):
        folder.create_bytes("waybill.zip", content.getvalue())
    context.addPyFile(f"{folder.uri}/waybill.zip")
    _distributed_to.add(context.applicationId)


def _pieces(values: pa.Array) -> Iterator[slice]:
    """Cut texts, lists or structs with a ``text`` into stretches whose lengths add up to about ``_PIECE_LENGTH``."""
    if pa.types.is_struct(values.type):
        values = values.field("text")
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    piece = (
        np.cumsum(measure(values).fill_null(0).to_numpy(), dtype=np.int64)
        // _CHUNK_SIZE
    )
    starts = np.flatnonzero(np.diff(piece, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def chunk_batches(
    column: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Batches cut into pieces in which one column has a bounded size."""
    return (batch[piece] for batch in batches for piece in _pieces(batch[column]))


def map_column(
    spark: SparkSession,
    compute: Callable[[pa.Array], pa.Array],
    values: Column,
    result: str,
) -> Column:
    """A column of the type ``result``, computed from pieces of a column of texts, lists or structs."""
    prepare_workers(spark)

    def in_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for piece in _pieces(batch):
                yield compute(batch[piece])

    in_pieces.__name__ = compute.__name__
    # The mark keeps the optimizer from copying the call into every expression and filter that uses its result.
    return F.arrow_udf(in_pieces, result).asNondeterministic()(values)


def map_texts(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Any number of rows of ``schema``, computed from pieces of ``rows``, which have a column ``text``."""
    prepare_workers(rows.sparkSession)

    def in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(compute, chunk_batches("text", batches))

    in_pieces.__name__ = compute.__name__
    return rows.mapInArrow(in_pieces, schema)
