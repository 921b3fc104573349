"""Tests for the materialized rollup: aggregate values, snapshots and incremental refresh."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import values
from tests.faults import stopped_before_publishing
from tests.rows import DAY, make_facility, record, make_shipment
from waybill.loading.shipments import (
    apply_landed_shipments,
    refresh_throughput_incremental,
    upsert_shipments,
)
from waybill.plans.report_library import run_report_library
from waybill.quality.rules import STATUSES, DataQualityError
from waybill.reports.facilities import facility_utilisation, peak_season_effect
from waybill.rollup.incremental import refresh_incrementally
from waybill.rollup.reconcile import rollup_staleness
from waybill.rollup.throughput import (
    OUTCOME_COLUMNS,
    THROUGHPUT,
    compute_throughput,
    daily_facility_throughput,
    refresh,
    refresh_throughput,
)
from waybill.sources.months import shipment_months
from waybill.sources.tables import DIMENSIONS, FACILITIES, LANDED_SHIPMENTS, SHIPMENTS
from waybill.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tables, target) -> Warehouse:
    """Return a warehouse with a refreshed rollup, one shipment in each of three months of 2025, and one in 2023."""
    source = tables(
        fact_shipment=[
            *(make_shipment(n, f"2025-{n:02d}-10") for n in (1, 2, 3)),
            make_shipment(4, "2023-04-10"),
        ]
    )
    Warehouse.arranged(spark, source, target, SHIPMENTS, *DIMENSIONS)
    warehouse = Warehouse(spark, target)
    refresh(warehouse)
    return warehouse


def merge_without_refresh(warehouse: Warehouse, source: str) -> None:
    apply_landed_shipments(
        warehouse,
        Warehouse(warehouse.spark, source).read(LANDED_SHIPMENTS),
        shipment_months(),
    )


def assert_rollup_up_to_date(warehouse: Warehouse) -> None:
    assert values(warehouse.read(THROUGHPUT)) == values(compute_throughput(warehouse))


def test_rollup_aggregates_one_shipment_of_each_status(spark, tables):
    shipments = [
        make_shipment(i, status=status, weight_grams=1001)
        for i, status in enumerate(STATUSES)
    ]
    source = tables(
        fact_shipment=shipments, dim_facility=[make_facility(1, capacity_per_day=32)]
    )
    rollup = daily_facility_throughput(spark, source)
    measures = values(
        rollup, *OUTCOME_COLUMNS, "total_weight_kg", "capacity_utilisation"
    )
    assert measures == [(5, 1, 1, 2, 50, Decimal("5.005"), Decimal("0.1563"))]


def test_refresh_is_atomic_and_retains_previous_snapshot(spark, tables, target):
    daily_facility_throughput(spark, tables(fact_shipment=[make_shipment(1)]), target)
    updated_source = tables(fact_shipment=[make_shipment(1), make_shipment(2)])
    with stopped_before_publishing(THROUGHPUT.name):
        refresh_throughput(spark, updated_source, target)
    assert values(Warehouse(spark, target).read(THROUGHPUT), "shipments_out") == [(1,)]
    snapshots = refresh_throughput(spark, updated_source, target)
    assert values(snapshots, "snapshot", "shipments_out") == [
        ("current", 2),
        ("previous", 1),
    ]


def test_snapshot_with_duplicate_keys_is_not_published(spark, tables, target):
    source = tables(
        fact_shipment=[make_shipment(1)],
        dim_facility=[make_facility(1), make_facility(1)],
    )
    with pytest.raises(DataQualityError, match="unique by facility_key, full_date"):
        daily_facility_throughput(spark, source, target)
    assert not Warehouse(spark, target).has(THROUGHPUT)


def test_incremental_refresh_covers_multiple_loads_and_skips_unchanged_years(
    tables, warehouse
):
    dirs_before = set(warehouse.stored(THROUGHPUT).version.folders)
    merge_without_refresh(
        warehouse, tables(landed_shipments=[record(1, "T2", "2025-06-10")])
    )
    merge_without_refresh(
        warehouse, tables(landed_shipments=[record(2, "NEW", "2024-03-11")])
    )
    rollup = refresh_incrementally(warehouse)
    assert_rollup_up_to_date(warehouse)
    assert sorted(path[-6:] for path in dirs_before & set(rollup.version.folders)) == [
        "202301"
    ]
    assert refresh_incrementally(warehouse).version == rollup.version


def test_interrupted_incremental_refresh_can_be_retried(
    spark, tables, target, warehouse
):
    source = tables(landed_shipments=[record(1, "T2", "2025-06-10")])
    with stopped_before_publishing(THROUGHPUT.name):
        refresh_throughput_incremental(spark, source, target)
    refresh_throughput_incremental(spark, source, target)
    assert_rollup_up_to_date(warehouse)


def test_untracked_changes_force_full_refresh(tables, warehouse):
    warehouse.stored(SHIPMENTS).publish(dropping=[202501])
    merge_without_refresh(warehouse, tables(landed_shipments=[record(1, "NEW")]))
    refresh_incrementally(warehouse)
    assert_rollup_up_to_date(warehouse)
    warehouse.stored(FACILITIES).replace(
        warehouse.read(FACILITIES).withColumn("region", F.lit("Merged"))
    )
    refresh_incrementally(warehouse)
    assert_rollup_up_to_date(warehouse)


def test_staleness_is_detected_when_row_counts_match(spark, tables, target, warehouse):
    assert rollup_staleness(spark, target).isEmpty()
    merge_without_refresh(
        warehouse,
        tables(landed_shipments=[record(1, "NEW", DAY), record(2, "T1", "2025-01-11")]),
    )
    assert values(
        rollup_staleness(spark, target),
        "full_date",
        "problem",
        "stored_shipments",
        "source_shipments",
    ) == [
        (date(2025, 1, 10), "extra", 1, None),
        (date(2025, 1, 11), "missing", None, 1),
        (date(2025, 3, 10), "different", 1, 2),
    ]


@pytest.mark.parametrize("report", [facility_utilisation, peak_season_effect])
def test_dashboard_reports_read_only_materialized_rollup(
    spark, target, warehouse, report
):
    files = report(spark, target).inputFiles()
    assert files and all(f"/{THROUGHPUT.name}/" in file for file in files)


def test_upsert_refreshes_materialized_rollup(spark, tables, target, warehouse, caplog):
    upsert_shipments(
        spark,
        tables(landed_shipments=[record(1, "T1", "2025-01-10", shipping_cost=20)]),
        target,
    )
    assert_rollup_up_to_date(warehouse)
    facility_utilisation(spark, target)
    assert "is behind" not in caplog.text


def test_stale_rollup_logs_warning_and_is_bypassed_by_report_library(
    spark, tables, target, warehouse, caplog
):
    merge_without_refresh(
        warehouse, tables(landed_shipments=[record(1, "NEW", origin_code="F5")])
    )
    assert facility_utilisation(spark, target).count() == 1
    assert "is behind" in caplog.text
    assert values(
        run_report_library(spark, target, report="facility_utilisation"), "row_count"
    ) == [(2,)]
