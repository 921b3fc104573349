"""Lookups served directly by the partitioning and sort order of the shipment and scan fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.times import Period
from waybill.journeys.steps import SCAN_ORDER
from waybill.operators.numbering import with_position
from waybill.sources.tables import SCANS, SHIPMENTS
from waybill.sources.warehouse import Warehouse

_SALT_BUCKETS_PER_MERCHANT = 4096


def scan_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    shipment_id: int = 1234567,
) -> DataFrame:
    """Return one parcel's scans in order. No date filter is needed, as each partition is sorted by ``shipment_id``."""
    warehouse = Warehouse.arranged(spark, source, target, SCANS)
    scans = warehouse.read(SCANS).filter(F.col("shipment_id") == shipment_id)
    if warehouse.hot_parcels(scans):
        ordered_scans = with_position(scans, SCAN_ORDER, "position").orderBy("position")
    else:
        scan_window = Window.partitionBy("shipment_id").orderBy(*SCAN_ORDER)
        ordered_scans = scans.withColumn(
            "position", F.row_number().over(scan_window)
        ).sortWithinPartitions("position")
    return ordered_scans.select(
        F.col("position").cast("int"), "scan_type", "scanned_at"
    )


def read_scan_range(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    start: str = "2025-06-01",
    end: str = "2025-07-01",
) -> DataFrame:
    """Read the scans in ``[start, end)``, pruning monthly partitions outside that range."""
    return Warehouse.arranged(spark, source, target, SCANS).read(
        SCANS, Period(start, end)
    )


def customer_recent_shipments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    limit: int = 20,
    customer_key: int | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Return the latest ``limit`` shipments per customer, ranked newest first, optionally for a single customer."""
    shipments = Warehouse.arranged(spark, source, target, SHIPMENTS).read(
        SHIPMENTS, Period(start, end)
    )
    if customer_key is not None:
        shipments = shipments.filter(F.col("customer_key") == customer_key)
    recency_window = Window.orderBy(F.desc("shipped_at"), "shipment_id")
    # Spark applies small limits in each task before the shuffle, so even a high-volume customer shuffles few rows.
    # Above the threshold, prefilter within salt buckets to limit skew.
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        bucket_position = F.row_number().over(
            recency_window.partitionBy("customer_key", "_part")
        )
        salted = shipments.withColumn(
            "_part", F.spark_partition_id() % _SALT_BUCKETS_PER_MERCHANT
        )
        shipments = salted.withColumn("_position", bucket_position).filter(
            F.col("_position") <= limit
        )
    position = F.row_number().over(recency_window.partitionBy("customer_key"))
    output_columns = (
        "shipment_id",
        "tracking_number",
        "shipped_at",
        "status",
        "shipping_cost",
    )
    return shipments.select(
        "customer_key", position.alias("position"), *output_columns
    ).filter(F.col("position") <= limit)
