"""Ad hoc Spark SQL queries over the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.sources.tables import DIMENSIONS, FACTS, FEEDS
from waybill.sources.warehouse import Warehouse
from waybill.streaming.shipments import LIVE_SHIPMENTS
from waybill.streaming.tracking import LIVE_POSITIONS


def register_views(warehouse: Warehouse) -> None:
    """Register the current version of every table in the folder as a temporary view with the same name.

    Tables partitioned by month have an extra ``month_key`` column. Only filters on that column prune partitions.
    Live table views do not have it, because they include changes not yet merged into the base table.
    """
    for table in (*DIMENSIONS, *FACTS, *FEEDS):
        if warehouse.folder.has(f"{table.name}.parquet"):
            warehouse.read(table).createOrReplaceTempView(table.name)
    for stored_table in warehouse.stored_tables():
        df = (
            stored_table.read_with_month()
            if any(stored_table.months)
            else stored_table.read()
        )
        df.createOrReplaceTempView(stored_table.table.name)
    for live_table in (LIVE_SHIPMENTS, LIVE_POSITIONS):
        if warehouse.has(live_table.settled):
            live_table.read(warehouse).createOrReplaceTempView(live_table.settled.name)


def run_sql(spark: SparkSession, source: str, *, query: str) -> DataFrame:
    """Run a Spark SQL query over the tables in a folder, including the rollup, quarantine tables and stored reports."""
    register_views(Warehouse(spark, source))
    return spark.sql(query)
