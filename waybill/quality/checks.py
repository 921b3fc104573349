"""Data quality checks beyond the row-level rules. Each scans full tables and returns every violation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.bits import count_distinct_remainders
from waybill.functions.exact import money_sum, coalesce_zero, truncated_div
from waybill.functions.logic import any_of
from waybill.functions.parcels import transit_micros
from waybill.functions.times import date_key, utc_day
from waybill.operators.joins import join_sparse, with_match_flag
from waybill.operators.sizing import materialize_if_large
from waybill.quality.rules import shipment_rules
from waybill.sources.tables import SCANS, SHIPMENTS
from waybill.sources.warehouse import Warehouse


def status_inconsistency() -> Column:
    """Return the type of mismatch between a shipment's status and delivery time, or null if they are consistent."""
    status = F.col("status")
    has_delivery_time = F.col("delivered_at").isNotNull()
    return F.when(
        (status == "delivered") & ~has_delivery_time, "delivered_without_time"
    ).when((status == "in_transit") & has_delivery_time, "in_transit_with_time")


def expected_date_key() -> Column:
    """Return the date key derived from a shipment's ``shipped_at``."""
    return date_key(utc_day("shipped_at"))


def sequence_stats() -> list[Column]:
    """Return aggregates for a parcel's scan count (``scans``) and its ``lowest`` and ``highest`` sequence numbers."""
    return [
        F.count("*").alias("scans"),
        F.min("scan_sequence").alias("lowest"),
        F.max("scan_sequence").alias("highest"),
    ]


def is_sequence_invalid() -> Column:
    """Return whether :func:`sequence_stats` shows that a parcel's scans are not numbered 1..n."""
    return (F.col("lowest") != 1) | (F.col("highest") != F.col("scans"))


def orphan_carriers(spark: SparkSession, source: str) -> DataFrame:
    """List shipments with no matching carrier. These are excluded from every carrier report."""
    warehouse = Warehouse(spark, source)
    orphans = warehouse.join(warehouse.read(SHIPMENTS), "carrier_key", how="left_anti")
    return orphans.select("shipment_id", "tracking_number", "shipped_at", "carrier_key")


def orphan_scans(spark: SparkSession, source: str) -> DataFrame:
    """List scans with no matching shipment."""
    warehouse = Warehouse(spark, source)
    flagged_scans = with_match_flag(
        warehouse.read(SCANS),
        warehouse.read(SHIPMENTS),
        "shipment_id",
        "shipped",
        join_sparse,
    )
    return flagged_scans.filter(~F.col("shipped")).select(*SCANS.columns)


def negative_transit(spark: SparkSession, source: str) -> DataFrame:
    """List shipments delivered before they were shipped. These bias mean transit times downward."""
    return (
        Warehouse(spark, source)
        .read(SHIPMENTS)
        .filter(~shipment_rules()["delivered_after_shipped"])
        .select("shipment_id", "tracking_number", "shipped_at", "delivered_at")
        .withColumn("transit_micros", transit_micros())
    )


def status_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """List shipments that are delivered without a delivery time, or in transit with one."""
    return (
        Warehouse(spark, source)
        .read(SHIPMENTS)
        .select(
            "shipment_id", "tracking_number", "status", "shipped_at", "delivered_at"
        )
        .withColumn("problem", status_inconsistency())
        .filter(F.col("problem").isNotNull())
    )


def date_key_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """List shipments whose date key differs from their UTC ship date, which makes reports date them inconsistently."""
    actual = F.col("date_key")
    expected = F.col("expected_date_key")
    return (
        Warehouse(spark, source)
        .read(SHIPMENTS)
        .select(
            "shipment_id",
            "shipped_at",
            "date_key",
            expected_date_key().alias("expected_date_key"),
        )
        .filter(actual != expected)
        .withColumn(
            "wrong_month", truncated_div(actual, 100) != truncated_div(expected, 100)
        )
    )


def find_duplicate_tracking_numbers(shipments: DataFrame) -> DataFrame:
    """Return duplicate tracking numbers with ``copies``, ``first_shipment_id`` and ``last_shipment_id``."""
    tracking_counts = shipments.groupBy("tracking_number").agg(
        F.count("*").alias("copies"),
        F.min("shipment_id").alias("first_shipment_id"),
        F.max("shipment_id").alias("last_shipment_id"),
    )
    return tracking_counts.filter(F.col("copies") > 1)


def duplicate_tracking(spark: SparkSession, source: str) -> DataFrame:
    """Find parcels loaded more than once, with their overcounted revenue and whether the duplicates are identical.

    Only tracking numbers and IDs go through the large shuffle. Full rows are compared only for the duplicates.
    """
    shipments = Warehouse(spark, source).read(SHIPMENTS)
    duplicates = materialize_if_large(find_duplicate_tracking_numbers(shipments))
    payload = F.struct(*(name for name in SHIPMENTS.columns if name != "shipment_id"))
    duplicate_cost = F.when(
        F.col("shipment_id") != F.col("first_shipment_id"), F.col("shipping_cost")
    )
    return (
        join_sparse(shipments, duplicates, "tracking_number")
        .groupBy(*duplicates.columns)
        .agg(
            money_sum(duplicate_cost).alias("surplus_revenue"),
            (F.min(payload) == F.max(payload)).alias("identical"),
        )
    )


def sequence_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find parcels whose scans are not numbered 1..n, checking the full scan history across month boundaries.

    The basic check uses only the min, max and count. A sequence such as 1, 2, 2, 4 passes it but is still reported.
    """
    # Use one bitmap per bucket of 64 sequence numbers, so a parcel shuffles as one row, not one per distinct number.
    bucket = F.shiftright("scan_sequence", 6)
    return (
        Warehouse(spark, source)
        .read(SCANS)
        .groupBy("shipment_id", bucket)
        .agg(
            *sequence_stats(),
            count_distinct_remainders(F.col("scan_sequence")).alias("distinct_numbers"),
        )
        .groupBy("shipment_id")
        .agg(
            F.sum("scans").alias("scans"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.sum("distinct_numbers").alias("distinct_numbers"),
        )
        .withColumn("fails_basic_check", is_sequence_invalid())
        .filter(
            F.col("fails_basic_check") | (F.col("distinct_numbers") < F.col("scans"))
        )
    )


def _find_inconsistent_shipments(shipments: DataFrame, scans: DataFrame) -> DataFrame:
    """Return shipments that are inconsistent with their scans, using one row of min/max aggregates per parcel."""

    def facility_key_bounds(scan_type: str) -> Column:
        facility_key = F.when(F.col("scan_type") == scan_type, F.col("facility_key"))
        return F.array(F.min(facility_key), F.max(facility_key))

    def has_facility_mismatch(bounds_col: str, key_col: str) -> Column:
        return (F.col(bounds_col)[0] != F.col(key_col)) | (
            F.col(bounds_col)[1] != F.col(key_col)
        )

    scan_stats = scans.groupBy("shipment_id").agg(
        F.min("scanned_at").alias("first_at"),
        F.max("scanned_at").alias("last_at"),
        facility_key_bounds("accepted").alias("origins"),
        facility_key_bounds("delivered").alias("destinations"),
    )
    mismatch_conditions = (
        F.col("first_at").isNull(),
        (F.col("status") == "delivered") & F.col("destinations")[0].isNull(),
        has_facility_mismatch("origins", "origin_facility_key"),
        has_facility_mismatch("destinations", "dest_facility_key"),
        F.col("first_at") < F.col("shipped_at"),
        F.col("last_at") > F.col("delivered_at"),
    )
    return (
        shipments.join(scan_stats, "shipment_id", "left")
        .filter(any_of(mismatch_conditions))
        .select(*shipments.columns)
    )


def shipment_scan_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile shipments with scans on each parcel's origin, destination and transit window.

    Violations are counted only for the few inconsistent parcels, which avoids shuffling individual scans.
    """
    warehouse = Warehouse(spark, source)
    shipments = warehouse.read(SHIPMENTS).select(
        "shipment_id",
        "status",
        "origin_facility_key",
        "dest_facility_key",
        "shipped_at",
        "delivered_at",
    )
    scans = warehouse.read(SCANS).select(
        "shipment_id", "scan_type", "facility_key", "scanned_at"
    )
    inconsistent_shipments = materialize_if_large(
        _find_inconsistent_shipments(shipments, scans)
    )

    scan_type = F.col("scan_type")
    facility_key = F.col("facility_key")
    scanned_at = F.col("scanned_at")
    violation_conditions = {
        "wrong_origin": (scan_type == "accepted")
        & (facility_key != F.col("origin_facility_key")),
        "wrong_destination": (scan_type == "delivered")
        & (facility_key != F.col("dest_facility_key")),
        "before_shipping": scanned_at < F.col("shipped_at"),
        "after_delivery": scanned_at > F.col("delivered_at"),
    }
    scan_counts = (
        join_sparse(scans, inconsistent_shipments, "shipment_id")
        .groupBy("shipment_id")
        .agg(
            F.count_if(scan_type == "delivered").alias("delivery_scans"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in violation_conditions.items()
            ),
        )
    )

    def build_violation(problem: str, condition: Column, scan_count: Column) -> Column:
        return F.when(
            condition,
            F.struct(
                F.lit(problem).alias("problem"), scan_count.alias("offending_scans")
            ),
        )

    delivery_scans = F.col("delivery_scans")
    zero = F.lit(0).cast("bigint")
    violations = F.array(
        build_violation("no_scans", delivery_scans.isNull(), zero),
        build_violation(
            "no_delivery_scan",
            (F.col("status") == "delivered") & (delivery_scans == 0),
            zero,
        ),
        *(
            build_violation(name, coalesce_zero(name) > 0, F.col(name))
            for name in violation_conditions
        ),
    )
    shipments_with_counts = inconsistent_shipments.join(
        scan_counts, "shipment_id", "left"
    )
    return shipments_with_counts.select("shipment_id", F.inline(violations)).filter(
        F.col("problem").isNotNull()
    )
