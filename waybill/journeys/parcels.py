"""Parcel-level reports: journey summaries, routing loops and idle parcels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.parcels import is_open_shipment
from waybill.functions.times import (
    MICROS_PER_HOUR,
    Period,
    timestamp_literal,
    micros_between,
)
from waybill.journeys.steps import SCAN_ORDER, with_previous_scan
from waybill.operators.joins import join_sparse
from waybill.operators.ordered import SLICE_COLUMN, RunningSum
from waybill.operators.picking import get_latest_records
from waybill.operators.sizing import materialize_if_large
from waybill.operators.stacking import union_all
from waybill.sources.tables import SCANS, SHIPMENTS
from waybill.sources.warehouse import Warehouse

ROUTE_SEPARATOR = ">"
UNKNOWN_FACILITY = "?"


def _concat_route(order_cols: Sequence[str], value_col: str) -> Column:
    """Aggregate a column's non-null values into a route string sorted by ``order_cols``, or null if there are none."""
    segments = F.sort_array(
        F.collect_list(
            F.when(F.col(value_col).isNotNull(), F.struct(*order_cols, value_col))
        )
    )
    return F.when(
        F.count(value_col) > 0, F.array_join(segments[value_col], ROUTE_SEPARATOR)
    )


def _summarise_journeys(
    steps: DataFrame, warehouse: Warehouse, *group_cols: str
) -> DataFrame:
    return (
        warehouse.join(steps, "facility_key", "facility_code", how="left")
        .withColumn(
            "stop",
            F.when(
                F.col("starts_visit"),
                F.coalesce("facility_code", F.lit(UNKNOWN_FACILITY)),
            ),
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("scans"),
            F.collect_set("facility_key").alias("facilities"),
            F.count_if(F.col("scan_type") == "exception").alias("exceptions"),
            F.min("scanned_at").alias("first_scan_at"),
            F.max("scanned_at").alias("last_scan_at"),
            F.max_by("scan_type", F.struct(*SCAN_ORDER)).alias("last_scan_type"),
            F.max("gap_micros").alias("longest_gap_micros"),
            _concat_route(SCAN_ORDER, "stop").alias("route"),
        )
    )


def _merge_partial_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("shipment_id").agg(
        F.sum("scans").alias("scans"),
        F.array_distinct(F.flatten(F.collect_list("facilities"))).alias("facilities"),
        F.sum("exceptions").alias("exceptions"),
        F.min("first_scan_at").alias("first_scan_at"),
        F.max("last_scan_at").alias("last_scan_at"),
        F.max_by("last_scan_type", SLICE_COLUMN).alias("last_scan_type"),
        F.max("longest_gap_micros").alias("longest_gap_micros"),
        _concat_route([SLICE_COLUMN], "route").alias("route"),
    )


def parcel_journeys(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each parcel's journey in one row: route, time span, longest gap, exceptions and last scan type."""
    warehouse = Warehouse(spark, source)
    regular_steps, *hot_key_parts = with_previous_scan(warehouse.read(SCANS))
    hot_key_journeys = (
        _merge_partial_summaries(
            _summarise_journeys(part, warehouse, "shipment_id", SLICE_COLUMN)
        )
        for part in hot_key_parts
    )
    journeys = union_all(
        [
            _summarise_journeys(regular_steps, warehouse, "shipment_id"),
            *hot_key_journeys,
        ]
    )
    return journeys.withColumn("facilities", F.size("facilities").cast("bigint"))


def _most_visited_facility(steps: DataFrame) -> DataFrame:
    facility_visits = steps.groupBy("shipment_id", "facility_key").agg(
        F.count_if("starts_visit").alias("visits"),
        F.min("step").alias("first_step"),
        micros_between(F.min("scanned_at"), F.max("scanned_at")).alias("micros"),
    )
    most_visited = F.max(
        F.struct("visits", -F.col("first_step"), "facility_key", "micros")
    )
    return facility_visits.groupBy("shipment_id").agg(
        F.sum("visits").alias("visits"),
        F.count("*").alias("facilities"),
        most_visited["facility_key"].alias("loop_facility_key"),
        most_visited["visits"].alias("loop_visits"),
        most_visited["micros"].alias("loop_micros"),
    )


def bouncing_parcels(
    spark: SparkSession, source: str, *, min_visits: int = 3
) -> DataFrame:
    """Find parcels with at least ``min_visits`` visits to one facility. Consecutive scans there count as one visit."""
    parts = with_previous_scan(
        Warehouse(spark, source).read(SCANS).drop("scan_type"),
        step=RunningSum(F.lit(1)),
    )
    return union_all(map(_most_visited_facility, parts)).filter(
        F.col("loop_visits") >= min_visits
    )


def stuck_parcels(
    spark: SparkSession, source: str, *, as_of: str = "2026-01-01", idle_hours: int = 48
) -> DataFrame:
    """List open parcels not scanned for more than ``idle_hours`` before ``as_of``, with their last known location."""
    warehouse = Warehouse(spark, source)
    period = Period(end=as_of)
    output_cols = ("shipment_id", "tracking_number", "carrier_key", "declared_value")
    open_parcels = materialize_if_large(
        warehouse.read(SHIPMENTS, period)
        .filter(is_open_shipment())
        .select(*output_cols, "shipped_at")
    )
    scans = join_sparse(
        warehouse.read(SCANS, period), open_parcels.select("shipment_id"), "shipment_id"
    )
    last_seen_at = F.coalesce("scanned_at", "shipped_at")
    idle_micros = micros_between(last_seen_at, timestamp_literal(as_of))
    return (
        open_parcels.join(
            get_latest_records(scans, ["shipment_id"], ["scanned_at", *SCAN_ORDER]),
            "shipment_id",
            "left",
        )
        .filter(idle_micros > idle_hours * MICROS_PER_HOUR)
        .select(
            *output_cols,
            last_seen_at.alias("last_seen_at"),
            F.col("scan_type").alias("last_scan_type"),
            F.col("facility_key").alias("last_facility_key"),
            (idle_micros / MICROS_PER_HOUR).alias("idle_hours"),
        )
    )
