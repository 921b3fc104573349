"""The daily throughput rollup: one row per origin facility and day with shipments."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.exact import money_sum, rounded_ratio
from waybill.functions.times import ALL_TIME, Period, utc_midnight
from waybill.operators.sizing import NO_HOT_KEYS
from waybill.quality.constraints import require_unique
from waybill.sources.stored import StoredTable
from waybill.sources.tables import DATES, FACILITIES, SHIPMENTS, Table
from waybill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

THROUGHPUT = Table(
    "daily_facility_throughput",
    (
        "full_date date",
        "year smallint",
        "month smallint",
        "is_peak_season boolean",
        "facility_key bigint",
        "facility_code string",
        "facility_name string",
        "region string",
        "capacity_per_day int",
        "shipments_out bigint",
        "delivered bigint",
        "delayed bigint",
        "failed bigint",
        "revenue decimal(20,2)",
        "total_weight_kg decimal(22,3)",
        "capacity_utilisation decimal(14,4)",
    ),
    month_of="full_date",
    by_year=True,
    sort_by=("region", "facility_key", "full_date"),
)
GRAIN = ("facility_key", "full_date")
OUTCOME_COLUMNS = ("shipments_out", "delivered", "delayed", "failed", "revenue")

# Snapshot metadata keys for the fingerprints of the source fact table and the two dimension tables.
LOAD_MARKER = "load_marker"
DIMENSION_MARKER = "dimension_marker"


def aggregate_daily_totals(shipments: DataFrame) -> DataFrame:
    """Aggregate batch or streaming shipments by origin ``facility_key`` and ``date_key``."""
    status = F.col("status")
    return shipments.groupBy(
        F.col("origin_facility_key").alias("facility_key"), "date_key"
    ).agg(
        F.count("*").alias("shipments_out"),
        F.count_if(status == "delivered").alias("delivered"),
        F.count_if(status == "delayed").alias("delayed"),
        F.count_if(status.isin("lost", "returned")).alias("failed"),
        money_sum("shipping_cost").alias("revenue"),
        F.sum("weight_grams").alias("weight_grams"),
    )


def enrich_totals(totals: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build rollup rows from :func:`aggregate_daily_totals` output, dropping unknown dates and facilities."""
    with_dates = warehouse.join(
        totals,
        "date_key",
        "full_date",
        "year",
        "month",
        "is_peak_season",
        hot=NO_HOT_KEYS,
    )
    with_facilities = warehouse.join(
        with_dates,
        "facility_key",
        "facility_code",
        "facility_name",
        "region",
        "capacity_per_day",
        hot=NO_HOT_KEYS,
    )
    derived_columns = {
        "total_weight_kg": (F.col("weight_grams").cast("decimal(19,0)") / 1000).cast(
            "decimal(22,3)"
        ),
        "capacity_utilisation": rounded_ratio(
            F.col("shipments_out"), F.col("capacity_per_day"), 14, 4
        ),
    }
    return with_facilities.withColumns(derived_columns).select(*THROUGHPUT.columns)


def compute_throughput(warehouse: Warehouse, period: Period = ALL_TIME) -> DataFrame:
    """Compute rollup rows from the current shipment fact table for days that start within ``period``."""
    shipments = warehouse.read(SHIPMENTS).filter(period.touches_day(F.col("date_key")))
    return enrich_totals(aggregate_daily_totals(shipments), warehouse).filter(
        period.contains(utc_midnight("full_date"))
    )


def read_throughput(warehouse: Warehouse, period: Period = ALL_TIME) -> DataFrame:
    """Read rollup rows for days that start within ``period``. Falls back to the fact table if no rollup is stored."""
    if not warehouse.has(THROUGHPUT):
        return compute_throughput(warehouse, period)
    if is_outdated(warehouse):
        log.warning(
            "The rollup in %s is behind its tables. Run refresh_throughput.",
            warehouse.folder.path,
        )
    return warehouse.read(THROUGHPUT, period)


def is_outdated(warehouse: Warehouse) -> bool:
    """Return whether the stored rollup's source tables are available and have changed since it was computed."""
    rollup = warehouse.stored(THROUGHPUT)
    if rollup.note(LOAD_MARKER) is None or not all(
        map(warehouse.has, (SHIPMENTS, DATES, FACILITIES))
    ):
        return False
    return any(
        rollup.note(name) != marker
        for name, marker in current_markers(warehouse).items()
    )


def check_grain(rollup: DataFrame) -> None:
    """Raise unless there is one row per facility and day. Duplicate dimension rows would violate this grain."""
    require_unique(rollup, GRAIN)


def current_markers(warehouse: Warehouse) -> dict[str, str]:
    """Return the current fact and dimension table fingerprints to store as snapshot metadata."""
    return {
        LOAD_MARKER: warehouse.stamp(SHIPMENTS),
        DIMENSION_MARKER: warehouse.stamp(DATES, FACILITIES),
    }


def refresh(warehouse: Warehouse) -> StoredTable:
    """Fully rebuild the rollup, validate its grain and publish it. Concurrent readers keep their existing snapshot."""
    markers = current_markers(warehouse)
    return warehouse.stored(THROUGHPUT).replace(
        compute_throughput(warehouse), audit=check_grain, **markers
    )


def daily_facility_throughput(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute and store volume, outcomes, revenue, weight and utilisation per origin facility and day."""
    return refresh(Warehouse.for_job(spark, source, target)).read()


def refresh_throughput(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the stored rollup without blocking readers and return the union of the previous and current snapshots."""
    current = refresh(Warehouse.for_job(spark, source, target))

    def read_with_label(snapshot: StoredTable, label: str) -> DataFrame:
        return snapshot.read().select(
            F.lit(label).alias("snapshot"), *GRAIN, *OUTCOME_COLUMNS
        )

    previous = current.as_of(current.version.number - 1)
    current_rows = read_with_label(current, "current")
    return (
        read_with_label(previous, "previous").unionByName(current_rows)
        if previous.exists
        else current_rows
    )
