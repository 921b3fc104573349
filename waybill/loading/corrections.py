"""Correct stored shipments using values that can be derived from the warehouse itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.parcels import is_open_shipment
from waybill.operators.joins import join_sparse
from waybill.operators.sizing import materialize_if_large
from waybill.quality.checks import expected_date_key
from waybill.rollup.incremental import merge_shipments, refresh_if_exists
from waybill.session import materialize
from waybill.sources.tables import SCANS, SHIPMENTS
from waybill.sources.warehouse import Warehouse


def repair_date_keys(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reset incorrect date keys to the ship date, so that all reports attribute a shipment to the same day.

    Shipments whose ship date is missing from the date dimension are skipped. Returns the corrections.
    """
    warehouse = Warehouse.for_job(spark, source, target)
    corrected = materialize(
        warehouse.read(SHIPMENTS)
        .withColumns(
            {"former_date_key": F.col("date_key"), "date_key": expected_date_key()}
        )
        .filter(F.col("date_key") != F.col("former_date_key"))
        .transform(warehouse.join, "date_key")
    )
    previous_keys = corrected.select(
        "shipment_id", F.col("former_date_key").alias("date_key")
    )
    merge_shipments(warehouse, previous_keys, corrected.select(*SHIPMENTS.columns))
    refresh_if_exists(warehouse)
    return corrected.select("shipment_id", "shipped_at", "former_date_key", "date_key")


def close_delivered_parcels(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill missing ``delivered_at`` values from the first delivery scan, removing those shipments from the backlog.

    In-transit parcels become delivered, while delayed parcels keep their status. Lost and returned parcels are skipped,
    and scans earlier than ``shipped_at`` are ignored. Returns the closed parcels.
    """
    warehouse = Warehouse.for_job(spark, source, target)
    status = F.col("status")
    needs_delivery_time = is_open_shipment() | (
        (status == "delivered") & F.col("delivered_at").isNull()
    )
    candidates = materialize_if_large(
        warehouse.read(SHIPMENTS).filter(needs_delivery_time).drop("delivered_at")
    )
    delivery_scans = (
        warehouse.read(SCANS)
        .filter(F.col("scan_type") == "delivered")
        .select("shipment_id", "scanned_at")
    )
    delivery_times = (
        join_sparse(
            delivery_scans,
            candidates.select("shipment_id", "shipped_at"),
            "shipment_id",
        )
        .filter(F.col("scanned_at") >= F.col("shipped_at"))
        .groupBy("shipment_id")
        .agg(F.min("scanned_at").alias("delivered_at"))
    )
    status_updates = {
        "former_status": status,
        "status": F.when(status == "in_transit", "delivered").otherwise(status),
    }
    closed = materialize(
        candidates.join(delivery_times, "shipment_id").withColumns(status_updates)
    )
    merge_shipments(warehouse, closed, closed.select(*SHIPMENTS.columns))
    refresh_if_exists(warehouse)
    return closed.select(
        "shipment_id",
        "tracking_number",
        "former_status",
        "status",
        "shipped_at",
        "delivered_at",
    )
