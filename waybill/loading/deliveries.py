"""Track consumed feed files so that each nightly load reads only new input instead of the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.stacking import union_all
from waybill.session import create_small_dataframe
from waybill.sources.files import list_input_files
from waybill.sources.tables import Table
from waybill.sources.warehouse import Warehouse

CONSUMED_FILES = Table(
    "consumed_files",
    ("feed string", "path string", "length bigint", "modified_micros bigint"),
)


class PendingFiles:
    """The files in ``feeds`` not yet consumed by a completed load. A file overwritten since then counts as new."""

    def __init__(self, warehouse: Warehouse, *feeds: Table) -> None:
        self._spark = warehouse.spark
        self._consumed = warehouse.stored(CONSUMED_FILES)
        landed_files = union_all(
            list_input_files(warehouse.read(feed)).withColumn("feed", F.lit(feed.name))
            for feed in feeds
        )
        # This collects only file metadata, which Spark has already listed on the driver.
        self._files = landed_files.join(
            self._consumed.read(), CONSUMED_FILES.columns, "left_anti"
        ).collect()

    def read(self, feed: Table) -> DataFrame:
        """Read the pending files of ``feed`` without opening those already consumed."""
        paths = [file.path for file in self._files if file.feed == feed.name]
        return self._spark.read.schema(feed.schema).parquet(*paths)

    def acknowledge(self) -> None:
        """Mark the pending files as consumed. Until this is called, a rerun will reprocess them."""
        if self._files:
            self._consumed.publish(
                create_small_dataframe(self._spark, self._files, CONSUMED_FILES.schema)
            )
