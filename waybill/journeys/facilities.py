"""Facility-level metrics: parcels handled, peak occupancy and lost parcels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.exact import floor_div, money_sum
from waybill.functions.times import MICROS_PER_HOUR, utc_month
from waybill.journeys.steps import SCAN_ORDER, dwell_micros, read_steps
from waybill.operators.joins import join_lookup, join_sparse
from waybill.operators.picking import get_latest_records
from waybill.operators.sizing import NO_HOT_KEYS, materialize_if_large
from waybill.sources.tables import FACILITIES, SCANS, SHIPMENTS, Table
from waybill.sources.warehouse import Warehouse

PARCEL_SKETCHES = Table("facility_month_sketches")

# An HLL sketch with 2^14 registers takes at most 16 kB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def _occupancy_changes(warehouse: Warehouse) -> DataFrame:
    """Return the arrival count (``stays``) and net occupancy ``change`` per facility and timestamp ``at``."""

    def make_event(timestamp_col: str, delta: int) -> Column:
        return F.struct(F.col(timestamp_col).alias("at"), F.lit(delta).alias("change"))

    return (
        read_steps(warehouse, "facility_key", "scan_type", "scanned_at")
        .filter(F.col("scan_type").isin("accepted", "arrived") & (dwell_micros() > 0))
        .select(
            "facility_key",
            F.inline(
                F.array(make_event("scanned_at", 1), make_event("next_scanned_at", -1))
            ),
        )
        .groupBy("facility_key", "at")
        .agg(
            F.count_if(F.col("change") > 0).alias("stays"),
            F.sum("change").alias("change"),
        )
    )


def facility_peak_occupancy(spark: SparkSession, source: str) -> DataFrame:
    """Compute each facility's peak number of concurrent parcels and the time it was first reached.

    A hub has too many arrivals and departures for a single window partition, so the running sum has two stages:
    find the local peak within each hour, then offset it by the cumulative net change of the preceding hours.
    """
    warehouse = Warehouse(spark, source)
    hour_window = Window.partitionBy("facility_key", "hour").orderBy("at")
    first_peak_at = F.min_by("at", F.struct(-F.col("level"), "at"))
    hourly_stats = (
        _occupancy_changes(warehouse)
        .withColumn("hour", floor_div(F.unix_micros("at"), MICROS_PER_HOUR))
        .withColumn("level", F.sum("change").over(hour_window))
        .groupBy("facility_key", "hour")
        .agg(
            F.sum("stays").alias("stays"),
            F.sum("change").alias("change"),
            F.max("level").alias("rise"),
            first_peak_at.alias("at"),
        )
    )
    opening_occupancy = F.sum("change").over(
        Window.partitionBy("facility_key").orderBy("hour")
    ) - F.col("change")
    peaks = (
        hourly_stats.withColumn("level", opening_occupancy + F.col("rise"))
        .groupBy("facility_key")
        .agg(
            F.sum("stays").alias("stays"),
            F.max("level").alias("peak_parcels"),
            first_peak_at.alias("peak_at"),
        )
    )
    facility_peaks = warehouse.read(FACILITIES).join(peaks, "facility_key", "left")
    return facility_peaks.select(
        "facility_code", "stays", "peak_parcels", "peak_at"
    ).fillna(0)


def loss_hotspots(spark: SparkSession, source: str) -> DataFrame:
    """Report lost parcels by last scanned facility, with the loss rate per thousand parcels handled."""
    warehouse = Warehouse(spark, source)
    shipments = warehouse.read(SHIPMENTS)
    scans = warehouse.read(SCANS).select("shipment_id", "facility_key", *SCAN_ORDER)
    shipment_facilities = scans.select("shipment_id", "facility_key").distinct()
    handled_counts = (
        join_lookup(
            shipment_facilities,
            shipments.select("shipment_id"),
            "shipment_id",
            hot=NO_HOT_KEYS,
        )
        .groupBy("facility_key")
        .agg(F.count("*").alias("parcels_handled"))
    )
    lost_parcels = materialize_if_large(
        shipments.filter(F.col("status") == "lost").select(
            "shipment_id", "declared_value"
        )
    )
    loss_totals = (
        get_latest_records(
            join_sparse(scans, lost_parcels, "shipment_id"), ["shipment_id"], SCAN_ORDER
        )
        .groupBy("facility_key")
        .agg(
            F.count("*").alias("lost_here"),
            money_sum("declared_value", 22).alias("value_lost"),
        )
    )
    return (
        warehouse.read(FACILITIES)
        .join(handled_counts, "facility_key", "left")
        .join(loss_totals, "facility_key", "left")
        .select("facility_code", "parcels_handled", "lost_here", "value_lost")
        .fillna(0)
        .withColumn(
            "lost_per_thousand",
            F.try_divide(F.col("lost_here") * 1000, F.col("parcels_handled")),
        )
    )


def approx_parcels_handled(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct parcel counts per facility and region by month, by year and overall.

    Distinct counts are not additive, but HyperLogLog sketches can be merged. One sketch is stored per facility and
    month, and all results are rolled up from those sketches.
    """
    warehouse = Warehouse.for_job(spark, source, target)

    def build_monthly_sketches() -> DataFrame:
        return (
            warehouse.read(SCANS)
            .groupBy("facility_key", utc_month("scanned_at").alias("month"))
            .agg(
                F.count("*").alias("scans"),
                F.hll_sketch_agg("shipment_id", _SKETCH_BITS).alias("sketch"),
            )
            .transform(warehouse.join, "facility_key", "facility_code", "region")
        )

    sketches = warehouse.build(
        PARCEL_SKETCHES, warehouse.stamp(SCANS, FACILITIES), build_monthly_sketches
    ).read()
    locations_by_level = F.create_map(
        F.lit("facility"), "facility_code", F.lit("region"), "region"
    )
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        sketches.select("*", F.explode(locations_by_level).alias("level", "place"))
        .withColumn("period", F.explode(periods))
        .groupBy("level", "place", "period")
        .agg(
            F.sum("scans").alias("scans"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("parcels"),
        )
    )
