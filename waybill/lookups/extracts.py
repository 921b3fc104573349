"""Warehouse extracts for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.parcels import is_sla_breached, transit_micros
from waybill.operators.joins import join_lookup
from waybill.session import run_concurrently
from waybill.sources.tables import SCANS, SHIPMENTS, Table
from waybill.sources.warehouse import Warehouse

WIDE_SHIPMENTS = Table(
    "shipments_wide",
    (
        "shipment_id bigint",
        "tracking_number string",
        "shipped_at timestamp",
        "status string",
        "shipping_cost decimal(10,2)",
        "full_date date",
        "is_peak_season boolean",
        "carrier_code string",
        "service_code string",
        "customer_name string",
        "segment string",
        "origin_code string",
        "origin_region string",
        "dest_code string",
        "dest_region string",
        "transit_micros bigint",
        "sla_breached boolean",
    ),
    month_of="shipped_at",
)
SAMPLED_SHIPMENTS = Table("sampled_shipments", SHIPMENTS.fields)
SAMPLED_SCANS = Table("sampled_scans", SCANS.fields)


def export_shipments_wide(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Denormalize the star schema into a wide table for analysts, partitioned by month.

    Shipments with an unmatched dimension key are dropped.
    """
    warehouse = Warehouse.for_job(spark, source, target)
    wide_shipments = (
        warehouse.read(SHIPMENTS)
        .drop("weight_grams", "declared_value", "zone_count")
        # Only the customer dimension can be too large to broadcast, so join it first while rows are narrow.
        .transform(warehouse.join, "customer_key", "customer_name", "segment")
        .transform(warehouse.join, "date_key", "full_date", "is_peak_season")
        .transform(warehouse.join, "carrier_key", "carrier_code")
        .transform(warehouse.join, "service_key", "service_code", "sla_hours")
        .transform(
            warehouse.join,
            "origin_facility_key",
            origin_code="facility_code",
            origin_region="region",
        )
        .transform(
            warehouse.join,
            "dest_facility_key",
            dest_code="facility_code",
            dest_region="region",
        )
        .withColumns(
            {"transit_micros": transit_micros(), "sla_breached": is_sla_breached()}
        )
    )
    return warehouse.stored(WIDE_SHIPMENTS).replace(wide_shipments).read()


def whole_parcel_sample(
    spark: SparkSession, source: str, target: str | None = None, *, divisor: int = 997
) -> DataFrame:
    """Write the shipments and scans whose ``shipment_id`` is divisible by ``divisor``, and return the sampled scans.

    Sampling by id is deterministic and keeps each parcel's full scan history, unlike sampling by row or by day.
    """
    warehouse = Warehouse.for_job(spark, source, target)

    def write_sample(fact_table: Table, sample_table: Table) -> DataFrame:
        sampled = warehouse.read(fact_table).filter(F.col("shipment_id") % divisor == 0)
        return warehouse.stored(sample_table).replace(sampled.hint("rebalance")).read()

    shipments, scans = run_concurrently(
        spark,
        lambda: write_sample(SHIPMENTS, SAMPLED_SHIPMENTS),
        lambda: write_sample(SCANS, SAMPLED_SCANS),
    )
    enriched_scans = join_lookup(
        scans, shipments.select("shipment_id", "tracking_number"), "shipment_id", "left"
    )
    return enriched_scans.select(
        "scan_id",
        "shipment_id",
        "scan_sequence",
        "scan_type",
        "scanned_at",
        "tracking_number",
    )
