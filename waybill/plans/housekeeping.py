"""Warehouse maintenance: retention, compaction, and listing unreferenced data folders for cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.times import Period, month_start, parse_utc_timestamp
from waybill.operators.stacking import union_all
from waybill.rollup.incremental import refresh_incrementally
from waybill.session import create_small_dataframe
from waybill.sources.layout import MONTH_KEY, partition_month
from waybill.sources.stored import clear_listing_cache
from waybill.sources.tables import FACTS, SCANS, Table
from waybill.sources.warehouse import Warehouse


def _with_partition_labels(monthly_df: DataFrame, fact: Table) -> DataFrame:
    label_cols = (
        F.lit(fact.name).alias("table_name"),
        month_start(F.col(MONTH_KEY)).alias("month"),
    )
    return monthly_df.select(*label_cols, "*").drop(MONTH_KEY)


def _count_removed_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    return (
        before_df.select(MONTH_KEY, F.lit(False).alias("kept"))
        .union(after_df.select(MONTH_KEY, F.lit(True)))
        .groupBy(MONTH_KEY)
        .agg(
            F.count_if(~F.col("kept")).alias("rows_before"),
            F.count_if("kept").alias("rows_kept"),
        )
        .withColumn("rows_dropped", F.col("rows_before") - F.col("rows_kept"))
    )


def expire_months(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cutoff: str = "2024-01-01",
) -> DataFrame:
    """Drop monthly partitions before ``cutoff`` from both fact tables, plus any later scans of expired shipments.

    Dropping a partition is a metadata-only operation, regardless of its size. Returns the dropped row counts per month.
    """
    cutoff_ts = parse_utc_timestamp(cutoff)
    if cutoff_ts != cutoff_ts.replace(day=1, hour=0, minute=0, second=0, microsecond=0):
        raise ValueError(f"The cut-off must be the start of a UTC month, not {cutoff}.")

    expired_period = Period(end=cutoff)
    warehouse = Warehouse.for_job(spark, source, target)
    shipments, scans = warehouse.adopt(*FACTS)
    before_dfs = {fact.table: fact.read_with_month() for fact in (shipments, scans)}

    # Drop shipments last: a rerun after an interruption still needs them to identify their later scans.
    scans.publish(dropping=scans.months_in(expired_period))
    warehouse.merge(
        SCANS,
        removing=shipments.read(shipments.months_in(expired_period)).select(
            "shipment_id"
        ),
    )
    shipments.publish(dropping=shipments.months_in(expired_period))
    refresh_incrementally(warehouse)
    return union_all(
        _with_partition_labels(
            _count_removed_rows(
                before_dfs[fact], warehouse.stored(fact).read_with_month()
            ),
            fact,
        )
        for fact in FACTS
    )


def partition_health(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report the row count, file count, size and misplaced row count of each monthly partition of both fact tables.

    Time range queries use partition pruning, so a row in the wrong partition would silently be missing from reports.
    """
    warehouse = Warehouse.arranged(spark, source, target, *FACTS)
    clear_listing_cache()

    def summarise_partitions(fact: Table) -> DataFrame:
        df = warehouse.stored(fact).read_with_month()
        in_wrong_partition = partition_month(fact, df) != F.col(MONTH_KEY)
        file_stats_df = df.groupBy(
            MONTH_KEY, "_metadata.file_path", "_metadata.file_size"
        ).agg(
            F.count("*").alias("row_count"),
            F.count_if(in_wrong_partition).alias("misfiled_rows"),
        )
        return file_stats_df.groupBy(MONTH_KEY).agg(
            F.sum("row_count").alias("row_count"),
            F.sum("misfiled_rows").alias("misfiled_rows"),
            F.count("*").alias("files"),
            F.sum("file_size").alias("size_bytes"),
        )

    return union_all(
        _with_partition_labels(summarise_partitions(fact), fact) for fact in FACTS
    )


def compact_facts(
    spark: SparkSession, target: str, *, max_folders: int = 8
) -> DataFrame:
    """Compact the fact partitions fragmented by nightly appends, sorting them by lookup key.

    Each file then holds a disjoint range of merchants or parcels, so a lookup reads one file per partition regardless
    of the file count. Set ``max_folders`` to 0 to rewrite all partitions. Returns the resulting partition statistics.
    """
    warehouse = Warehouse(spark, target)
    for fact in FACTS:
        warehouse.stored(fact).compact_months(max_folders)
    return partition_health(spark, target)


def retired_folders(
    spark: SparkSession, source: str, *, keep_versions: int = 2
) -> DataFrame:
    """List the data folders not referenced by any of a table's latest ``keep_versions`` versions.

    Jobs never delete stored data. These folders hold expired partitions, superseded rows and orphan files from
    interrupted runs. They are safe to delete, provided that no job was writing while the list was generated.
    """
    if keep_versions < 1:
        raise ValueError("At least the current version must be kept.")
    tables = Warehouse(spark, source).stored_tables()
    unreferenced_folders = [
        (stored_table.table.name, folder)
        for stored_table in tables
        for folder in stored_table.retired_folders(keep_versions)
    ]
    return create_small_dataframe(
        spark, unreferenced_folders, "table_name string, folder string"
    )
