"""Incremental rollup refresh, limited to the days affected by loads.

Before modifying the shipment fact table, a load records the affected days under a load marker: the table's
fingerprint before the load. The rollup stores the marker of the fact version it was computed from. If every change
since then has been recorded this way, only the affected days are recomputed. Otherwise the fact table was modified
outside a load, and the rollup is fully rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.rollup.throughput import (
    DIMENSION_MARKER,
    LOAD_MARKER,
    THROUGHPUT,
    check_grain,
    current_markers,
    aggregate_daily_totals,
    enrich_totals,
    refresh,
)
from waybill.sources.layout import partition_month
from waybill.sources.stored import StoredTable
from waybill.sources.tables import SHIPMENTS, Table
from waybill.sources.warehouse import Warehouse

TOUCHED_DAYS = Table("touched_days", ("load_marker string", "date_key bigint"))

# Metadata key on the shipment fact table. Stores the version a load published and the marker it started from.
_LAST_LOAD_MARKER = "last_load"


def merge_shipments(
    warehouse: Warehouse, old_rows: DataFrame, new_rows: DataFrame | None = None
) -> StoredTable:
    """Replace ``old_rows`` (identified by ``shipment_id`` and ``date_key``) with ``new_rows`` in the fact table.

    Affected days are recorded before the merge, so an interrupted run may record extra days but never misses any.
    """
    fact = warehouse.stored(SHIPMENTS)
    marker = warehouse.stamp(SHIPMENTS)
    affected_days = old_rows.select("date_key")
    if new_rows is not None:
        affected_days = affected_days.union(new_rows.select("date_key"))
    if fact.exists and affected_days.isEmpty():
        return fact
    warehouse.stored(TOUCHED_DAYS).publish(
        affected_days.distinct().withColumn("load_marker", F.lit(marker))
    )
    load_metadata = {"version": fact.version.number + 1, "marker": marker}
    return warehouse.merge(
        SHIPMENTS,
        old_rows.select("shipment_id"),
        new_rows,
        **{_LAST_LOAD_MARKER: load_metadata},
    )


def _get_load_markers_since(
    warehouse: Warehouse, marker: str | None
) -> list[str] | None:
    """Return the markers of all loads since ``marker``, or None if loads do not account for every fact table change."""
    fact, markers = warehouse.stored(SHIPMENTS), []
    while fact.note(_LAST_LOAD_MARKER, {}).get("version") == fact.version.number:
        markers.append(fact.note(_LAST_LOAD_MARKER)["marker"])
        if markers[-1] == marker:
            return markers
        fact = fact.as_of(fact.version.number - 1)
    return None


def refresh_incrementally(warehouse: Warehouse) -> StoredTable:
    """Refresh the stored rollup, incrementally where possible. Its rows and markers are committed atomically."""
    rollup = warehouse.stored(THROUGHPUT)
    markers = current_markers(warehouse)
    if rollup.note(DIMENSION_MARKER) != markers[DIMENSION_MARKER]:
        return refresh(warehouse)
    if rollup.note(LOAD_MARKER) == markers[LOAD_MARKER]:
        return rollup
    load_markers = _get_load_markers_since(warehouse, rollup.note(LOAD_MARKER))
    if load_markers is None:
        return refresh(warehouse)

    # Safe to collect: bounded by the calendar. Literal date filters are pushed down to Parquet to skip other files.
    date_keys = (
        warehouse.read(TOUCHED_DAYS)
        .filter(F.col("load_marker").isin(load_markers))
        .select("date_key")
        .distinct()
    )
    affected_dates = warehouse.join(date_keys, "date_key", "full_date")
    days = affected_dates.withColumn(
        "month", partition_month(THROUGHPUT, affected_dates)
    ).collect()
    months = {day.month for day in days}
    shipments = warehouse.read(SHIPMENTS).filter(
        F.col("date_key").isin([day.date_key for day in days])
    )
    unchanged_rows = rollup.read(months).filter(
        ~F.col("full_date").isin([day.full_date for day in days])
    )
    refreshed_rows = unchanged_rows.unionByName(
        enrich_totals(aggregate_daily_totals(shipments), warehouse)
    )
    return rollup.publish(refreshed_rows, dropping=months, audit=check_grain, **markers)


def refresh_if_exists(warehouse: Warehouse) -> None:
    """Refresh the rollup after a fact table correction, if the warehouse has a stored rollup."""
    if warehouse.has(THROUGHPUT):
        refresh_incrementally(warehouse)
