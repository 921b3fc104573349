"""Exactly-once streaming writes to versioned tables.

After a restart, Spark replays the last batch with the same batch ID. Each table commits the batch ID atomically with
the batch's rows, so it can detect and skip replays.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.joins import join_lookup, prefilter_for_join
from waybill.operators.sizing import NO_HOT_KEYS
from waybill.session import limit_partition_bytes, scratch_scope
from waybill.sources.files import Folder
from waybill.sources.tables import Table
from waybill.sources.warehouse import Warehouse

# Limits the batch size when a stream starts with a backlog.
FILES_PER_BATCH = 1000
# Limits memory per task. Deduplicating by key sorts a task's entire input, and rows in memory take over ten times
# their size in Parquet. Larger batches therefore get more tasks rather than larger ones.
_BYTES_PER_TASK = 32 * 1024**2
# Small appends to a month partition are compacted once there are more than this many.
_MAX_APPENDS_PER_MONTH = 64


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Read ``<table>.parquet`` in ``folder`` as a stream. It can be a single file or a folder of incoming files."""
    if not Folder(spark, folder).has(f"{table.name}.parquet"):
        raise FileNotFoundError(
            f"{folder} has no {table.name}.parquet. Streams read plain files, not a stored table."
        )
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source rejects a path to a single file, but accepts a glob that matches only that file.
    return reader.parquet(f"{folder}/{{{table.name}.parquet}}")


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes. Only its first write to each table is committed."""

    rows: DataFrame
    stream: str
    number: int
    warehouse: Warehouse

    @property
    def _marker(self) -> str:
        return f"last_batch_of_{self.stream}"

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to ``table``."""
        return self.warehouse.stored(table).note(self._marker, -1) >= self.number

    def merge(
        self,
        table: Table,
        removing: DataFrame | None = None,
        adding: DataFrame | None = None,
        **notes: Any,
    ) -> None:
        """Delete the rows whose key is in ``removing`` and insert the rows in ``adding``."""
        if not self.is_in(table):
            stored = self.warehouse.merge(
                table, removing, adding, **notes, **{self._marker: self.number}
            )
            stored.compact_appends(_MAX_APPENDS_PER_MONTH)

    def replace(self, table: Table, df: DataFrame, **notes: Any) -> None:
        """Overwrite the table with ``df``."""
        if not self.is_in(table):
            self.warehouse.stored(table).replace(
                df, **notes, **{self._marker: self.number}
            )

    def append_missing(self, table: Table, df: DataFrame, *keys: str) -> None:
        """Append the rows whose keys are not already in the table."""
        if not self.is_in(table):
            stored = self.warehouse.append_missing(
                table, df, *keys, **{self._marker: self.number}
            )
            stored.compact_appends(_MAX_APPENDS_PER_MONTH)

    def lookup(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows matching the single key column of ``keys_df``. The table must have few rows per key."""
        (join_key,) = keys_df.columns
        candidates_df = prefilter_for_join(
            self.warehouse.stored(table).read(), keys_df, join_key
        )
        return join_lookup(candidates_df, keys_df, join_key, "left_semi", NO_HOT_KEYS)


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    output_table: Table,
    process_batch: Callable[[MicroBatch], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> DataFrame:
    """Run ``process_batch`` on each micro-batch, and read ``output_table`` once all available files are processed.

    With an ``interval`` such as ``"5 minutes"``, poll for new files at that interval until the query is stopped.
    """
    spark = warehouse.spark
    # Omit the source fallback: sink tables hold only streamed data and must not be seeded from same-named source tables.
    sink_warehouse = Warehouse(spark, warehouse.folder.path)

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(
                MicroBatch(batch_df, output_table.name, batch_id, sink_warehouse)
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option(
            "checkpointLocation",
            f"{warehouse.folder.path}/{output_table.name}/_checkpoint",
        )
        .foreachBatch(run_batch)
        .trigger(**trigger)
    )
    # Each batch's input partitions are sized using the current session config, not the config at query start.
    with limit_partition_bytes(spark, _BYTES_PER_TASK):
        writer.start().awaitTermination()
    return warehouse.stored(output_table).read()
