"""Shipment exceptions, materialized separately because they make up only about an eighth of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.times import Period
from waybill.sources.tables import CARRIERS, SHIPMENTS, Table
from waybill.sources.warehouse import Warehouse

EXCEPTIONS = Table(
    "shipment_exceptions",
    (
        "shipment_id bigint",
        "carrier_key bigint",
        "carrier_code string",
        "shipped_at timestamp",
        "delivered_at timestamp",
        "tracking_number string",
        "status string",
        "customer_key bigint",
        "declared_value decimal(12,2)",
    ),
    month_of="shipped_at",
    sort_by=("carrier_key", "shipped_at"),
)


def carrier_exceptions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    carrier_key: int | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Return shipments whose status is not 'delivered', optionally filtered by carrier.

    The backing table is partitioned by month and sorted by carrier. It is rebuilt only when the shipments or carriers
    have changed since the last call.
    """
    warehouse = Warehouse.for_job(spark, source, target)

    def build_exceptions() -> DataFrame:
        shipments = warehouse.read(SHIPMENTS).filter(F.col("status") != "delivered")
        return warehouse.join(shipments, "carrier_key", "carrier_code", how="left")

    warehouse.build(EXCEPTIONS, warehouse.stamp(SHIPMENTS, CARRIERS), build_exceptions)
    exceptions = warehouse.read(EXCEPTIONS, Period(start, end))
    return (
        exceptions
        if carrier_key is None
        else exceptions.filter(F.col("carrier_key") == carrier_key)
    )
