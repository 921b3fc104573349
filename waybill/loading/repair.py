"""Deduplicate shipments and scans after a double load.

Few parcels are affected, so candidates are found by reading a few fact columns. Only their scans are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.exact import money_sum
from waybill.operators.joins import join_sparse
from waybill.operators.repeats import find_candidate_duplicate_groups
from waybill.operators.sizing import NO_HOT_KEYS, materialize_if_large
from waybill.quality.checks import find_duplicate_tracking_numbers
from waybill.rollup.incremental import merge_shipments, refresh_if_exists
from waybill.session import materialize, run_concurrently
from waybill.sources.layout import MONTH_KEY, with_partition_column
from waybill.sources.tables import SCANS, SHIPMENTS
from waybill.sources.warehouse import Warehouse

_SCAN_DEDUP_KEYS = [
    "kept_shipment_id",
    "scanned_at",
    "facility_key",
    "scan_type",
    "scan_sequence",
]


def _find_duplicate_candidates(shipments: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the shipments that share a tracking number or may have duplicate scans.

    ``kept_shipment_id`` is the lowest shipment ID for the tracking number.
    """
    duplicate_tracking_numbers, candidate_shipment_ids = run_concurrently(
        shipments.sparkSession,
        lambda: materialize_if_large(
            find_duplicate_tracking_numbers(shipments).select(
                "tracking_number", "first_shipment_id"
            )
        ),
        lambda: materialize_if_large(
            find_candidate_duplicate_groups(scans, "shipment_id", "scan_sequence")
        ),
    )
    projected = shipments.select(
        "shipment_id", "tracking_number", "date_key", "shipping_cost"
    )
    return (
        join_sparse(projected, duplicate_tracking_numbers, "tracking_number")
        .unionByName(
            join_sparse(
                projected, candidate_shipment_ids, "shipment_id", hot=NO_HOT_KEYS
            ),
            allowMissingColumns=True,
        )
        .groupBy(*projected.columns)
        .agg(
            F.coalesce(F.min("first_shipment_id"), "shipment_id").alias(
                "kept_shipment_id"
            )
        )
    )


def _deduplicate_scans(scans: DataFrame) -> DataFrame:
    """Keep the lowest-ID scan in each duplicate group, with its original ``shipment_id`` and a ``copies`` count."""
    return scans.groupBy(*_SCAN_DEDUP_KEYS).agg(
        F.min("scan_id").alias("scan_id"),
        F.min_by("shipment_id", "scan_id").alias("shipment_id"),
        F.count("*").alias("copies"),
    )


def _summarise_repair(
    candidates: DataFrame, deduplicated_scans: DataFrame
) -> DataFrame:
    is_duplicate = F.col("shipment_id") != F.col("kept_shipment_id")
    shipment_stats = candidates.groupBy("tracking_number", "kept_shipment_id").agg(
        F.count_if(is_duplicate).alias("shipments_removed"),
        money_sum(F.when(is_duplicate, F.col("shipping_cost")).otherwise(0)).alias(
            "revenue_removed"
        ),
    )
    scan_stats = deduplicated_scans.groupBy("kept_shipment_id").agg(
        F.count("*").alias("scans_kept"),
        F.sum(F.col("copies") - 1).alias("scans_removed"),
    )
    return (
        shipment_stats.join(scan_stats, "kept_shipment_id", "left")
        .fillna(0, ["scans_kept", "scans_removed"])
        .filter((F.col("shipments_removed") > 0) | (F.col("scans_removed") > 0))
        .select(*shipment_stats.columns, "scans_kept", "scans_removed")
    )


def remove_double_loads(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Keep the first shipment per tracking number, reassign its duplicates' scans to it, and deduplicate scans.

    Orphan scans are left unchanged. Returns a summary of what was removed for each affected parcel.
    """
    warehouse = Warehouse.for_job(spark, source, target)
    scans = warehouse.read(SCANS)
    candidates = materialize(
        _find_duplicate_candidates(warehouse.read(SHIPMENTS), scans)
    )
    candidate_scans = materialize(
        join_sparse(
            scans, candidates.select("shipment_id", "kept_shipment_id"), "shipment_id"
        )
    )
    deduplicated_scans = materialize_if_large(_deduplicate_scans(candidate_scans))

    is_canonical = F.col("shipment_id") == F.col("kept_shipment_id")
    scans_to_delete = (
        with_partition_column(SCANS, candidate_scans)
        .join(deduplicated_scans.filter(is_canonical), "scan_id", "left_anti")
        .select("scan_id", MONTH_KEY)
    )
    reassigned_scans = deduplicated_scans.filter(~is_canonical).withColumn(
        "shipment_id", F.col("kept_shipment_id")
    )
    # Merge scans first: if the job fails between the merges, the duplicate shipments still exist to map their scans.
    warehouse.merge(
        SCANS,
        removing=materialize_if_large(scans_to_delete),
        adding=reassigned_scans.select(*SCANS.columns),
    )
    merge_shipments(warehouse, candidates.filter(~is_canonical))
    refresh_if_exists(warehouse)
    return _summarise_repair(candidates, deduplicated_scans)
