"""Weighted allocation of parcels to carriers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.draws import HASH_RANGE, portable_hash, weighted_choice
from waybill.sources.tables import SHIPMENTS
from waybill.sources.warehouse import Warehouse

# The cumulative shares of the first eight of nine carrier quotas.
CARRIER_CUTOFFS = (0.34, 0.60, 0.74, 0.85, 0.92, 0.96, 0.985, 0.995)


def weighted_carrier_split(spark: SparkSession, source: str) -> DataFrame:
    """Assign each parcel to one of nine carrier quotas using a deterministic hash of its tracking number."""
    quota = weighted_choice(F.col("draw") / HASH_RANGE, CARRIER_CUTOFFS)
    return (
        Warehouse(spark, source)
        .read(SHIPMENTS)
        .withColumn("draw", portable_hash("carrier", "tracking_number"))
        .select("shipment_id", "draw", quota.alias("quota"), "carrier_key")
    )
