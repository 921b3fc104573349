"""Spark session configuration, and shared scratch storage for truncating lineage."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybill.sources.files import Folder

# The default timestamp encoding has no Parquet statistics, which prevents row group skipping on time filters.
TIMESTAMP_ENCODING = "spark.sql.parquet.outputTimestampType"
# These settings affect only performance and memory use, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    TIMESTAMP_ENCODING: "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Journey window output is already sorted by parcel, so it can be aggregated without another sort or hash.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    # Keeps streaming state on the executors' disks instead of their heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# These can only be set at session startup.
_STARTUP_SETTINGS = {
    # Capturing the Python call site of a column expression takes several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full run generates more classes than the default cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.ui.enabled": "false",
}

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)
# Maps each active override to its reference count and the original value to restore.
_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_overrides_lock = Lock()


def build_session(
    app_name: str = "waybill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, using the recommended values for anything left unset."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_recommended_settings(builder.getOrCreate())


def apply_recommended_settings(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings to a running session without overriding explicitly configured values."""
    recommended = dict(RECOMMENDED_SETTINGS)
    if _is_local(spark):
        recommended["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        # In local mode, listing partitions on the driver is faster than launching a listing job.
        recommended["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "1024"
    for name, value in recommended.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it when the last thread using the override exits."""
    with _overrides_lock:
        ref_count, original_value = _overrides.get((spark, setting)) or (
            0,
            spark.conf.get(setting, None),
        )
        _overrides[spark, setting] = ref_count + 1, original_value
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original_value = _overrides.pop((spark, setting))
            if ref_count > 1:
                _overrides[spark, setting] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, original_value)


def limit_partition_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap the input partition size at ``max_bytes``, keeping the session's limit if it is smaller."""
    setting = "spark.sql.files.maxPartitionBytes"
    number, unit = re.search(
        r"(\d+)([kmgtp]?)", spark.conf.get(setting).lower()
    ).groups()
    current_bytes = int(number) * 1024 ** ("", *"kmgtp").index(unit)
    return overridden(spark, setting, str(min(max_bytes, current_bytes)))


def _is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks share the driver's process and file system."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="waybill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the cluster's shared checkpoint folder."""
    return f"{_scratch_root(spark)}/waybill-{spark.sparkContext.applicationId}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a new, unique scratch path under the application folder."""
    folder = f"{application_folder(spark)}/{uuid.uuid4().hex}"
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete scratch folders created in the block. Results backed by them must be consumed before then."""
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            Folder(spark, folder).remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    The copy survives executor loss and provides a known size and column statistics for downstream steps.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Using Arrow gives it a known size and avoids Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that one step's straggler tasks do not leave the cluster idle.

    Returns results in input order. If any steps fail, the first failure is raised after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
