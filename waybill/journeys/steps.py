"""Lead and lag helpers that pair each scan with the parcel's next or previous scan, the basis of journey analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.times import Period, micros_between
from waybill.operators.ordered import (
    WindowMeasure,
    Next,
    Lag,
    with_window_measures,
    compute_window_parts,
)
from waybill.operators.sizing import HotKeys
from waybill.sources.tables import SCANS, Table
from waybill.sources.warehouse import Warehouse

# Scanner clocks are unreliable, so sort by sequence number and break ties by load order.
SCAN_ORDER = ("scan_sequence", "scan_id")

JOURNEY_STEPS = Table("journey_steps")


def with_next_scan(
    scans: DataFrame, *columns: str, hot: HotKeys | None = None
) -> DataFrame:
    """Add ``next_<column>`` for each of ``columns`` from the parcel's next scan, or null on its last scan."""
    return with_window_measures(
        scans,
        "shipment_id",
        SCAN_ORDER,
        hot,
        **{f"next_{name}": Next(name) for name in columns},
    )


def read_steps(
    warehouse: Warehouse, *columns: str, hot: HotKeys | None = None
) -> DataFrame:
    """Return ``shipment_id``, ``columns`` and each ``next_<column>`` per scan, reusing materialized steps if fresh."""
    if warehouse.is_built_from(JOURNEY_STEPS, SCANS):
        steps = warehouse.read(JOURNEY_STEPS)
    else:
        scans = warehouse.read(SCANS).select("shipment_id", *SCAN_ORDER, *columns)
        steps = with_next_scan(
            scans, *columns, hot=warehouse.hot_parcels(scans) if hot is None else hot
        )
    return steps.select("shipment_id", *columns, *(f"next_{name}" for name in columns))


def with_previous_scan(
    scans: DataFrame, **extra_measures: WindowMeasure
) -> list[DataFrame]:
    """Add ``gap_micros`` since the parcel's previous scan and a ``starts_visit`` flag for each new facility visit.

    Regular and hot-key parcels are returned as separate DataFrames, ready to be aggregated by parcel.
    """
    lag_measures = {
        "previous_facility": Lag("facility_key"),
        "previous_at": Lag("scanned_at"),
    }
    derived_cols = {
        "gap_micros": micros_between("previous_at", "scanned_at"),
        "starts_visit": ~F.col("facility_key").eqNullSafe(F.col("previous_facility")),
    }
    return [
        part.withColumns(derived_cols)
        for part in compute_window_parts(
            scans, "shipment_id", SCAN_ORDER, **lag_measures, **extra_measures
        )
    ]


def dwell_micros() -> Column:
    """Return the microseconds from a scan to the next one, negative if their timestamps are out of order."""
    return micros_between("scanned_at", "next_scanned_at")


def journey_dwell(
    spark: SparkSession,
    source: str,
    *,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Return each scan at a known facility with the parcel's next such scan and the dwell time between them.

    The time filter is applied before scans are paired, so journeys that extend past ``end`` are truncated.
    """
    warehouse = Warehouse(spark, source)
    scans = warehouse.read(SCANS, Period(start, end))
    return (
        warehouse.join(scans, "facility_key")
        .transform(
            with_next_scan, "scanned_at", "scan_type", hot=warehouse.hot_parcels(scans)
        )
        # Join facility names after the window so the shuffle carries only the facility key.
        .transform(warehouse.join, "facility_key", "facility_name", how="left")
        .select(
            "scan_id",
            "shipment_id",
            "scan_sequence",
            "scan_type",
            "facility_name",
            "scanned_at",
            F.col("next_scanned_at").alias("next_scan_at"),
            dwell_micros().alias("dwell_micros"),
            "next_scan_type",
        )
    )


def store_journey_steps(spark: SparkSession, target: str) -> DataFrame:
    """Materialize each scan with its next scan, so multiple journey analyses shuffle the scan fact table only once.

    The dwell, occupancy, transition and network reports reuse this table until the scans change.
    """
    warehouse = Warehouse(spark, target)

    def build_steps() -> DataFrame:
        return with_next_scan(
            warehouse.read(SCANS), "scanned_at", "facility_key", "scan_type"
        )

    return warehouse.build(JOURNEY_STEPS, warehouse.stamp(SCANS), build_steps).read()
