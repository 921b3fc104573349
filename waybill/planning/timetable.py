"""Planned journeys: the expected scan events for each parcel, evenly spaced over its transit time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.exact import rounded_div, truncated_div
from waybill.functions.parcels import transit_micros
from waybill.functions.times import MICROS_PER_HOUR, add_micros
from waybill.sources.tables import SHIPMENTS, Table
from waybill.sources.warehouse import Warehouse

PLANNED_SCANS = Table(
    "planned_scans", month_of="planned_at", sort_by=("shipment_id", "scan_sequence")
)

FEWEST_SCANS, MOST_SCANS = 3, 21
# Default transit time for parcels with no delivery timestamp.
NOMINAL_TRANSIT_HOURS = 48


def generate_planned_scans(shipments_df: DataFrame, scan_count: Column) -> DataFrame:
    """Explode each shipment into ``scan_count`` scans (at least two), evenly spaced from shipping to delivery.

    The first scan is at the origin and the last at the destination. Intermediate scans have a null ``facility_key``.
    """
    total_legs = F.col("legs")
    completed_legs = F.col("legs_done")
    remaining_legs = total_legs - completed_legs
    duration_micros = F.coalesce(
        transit_micros(), F.lit(NOMINAL_TRANSIT_HOURS * MICROS_PER_HOUR)
    )
    # Divide first and round only the remainder term to keep the result exact and avoid overflow.
    offset_micros = truncated_div(
        duration_micros, total_legs
    ) * completed_legs + rounded_div(
        duration_micros % total_legs * completed_legs, total_legs
    )
    final_scan_type = F.when(F.col("status") == "delivered", "delivered").otherwise(
        "exception"
    )
    transit_scan_type = (
        F.when(remaining_legs == 1, "out_for_delivery")
        .when(completed_legs % 2 == 1, "departed")
        .otherwise("arrived")
    )
    facility_key = F.when(completed_legs == 0, F.col("origin_facility_key")).when(
        remaining_legs == 0, F.col("dest_facility_key")
    )
    return (
        shipments_df.withColumn("legs", scan_count.cast("int") - 1)
        .withColumn("legs_done", F.explode(F.sequence(F.lit(0), total_legs)))
        .select(
            "shipment_id",
            (completed_legs + 1).cast("smallint").alias("scan_sequence"),
            add_micros("shipped_at", offset_micros).alias("planned_at"),
            facility_key.alias("facility_key"),
            F.when(completed_legs == 0, "accepted")
            .when(remaining_legs == 0, final_scan_type)
            .otherwise(transit_scan_type)
            .alias("scan_type"),
        )
    )


def planned_journeys(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the planned scans for every shipment: one per tariff zone crossed, plus the origin and destination."""
    warehouse = Warehouse.for_job(spark, source, target)
    scan_count = F.least(
        F.greatest(F.col("zone_count").cast("int") + 2, F.lit(FEWEST_SCANS)),
        F.lit(MOST_SCANS),
    )
    return (
        warehouse.stored(PLANNED_SCANS)
        .replace(generate_planned_scans(warehouse.read(SHIPMENTS), scan_count))
        .read()
    )
