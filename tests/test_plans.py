"""End-to-end tests for the build, nightly load, retention and report library, with failures injected at each step."""

from __future__ import annotations

import pytest

from tests.compare import values
from tests.faults import count_table_versions, stopped_before_publishing
from tests.messy import MessyData
from tests.rows import (
    utc_datetime,
    make_carrier,
    make_customer_change,
    make_journey_scans,
    make_message,
    payload,
    record,
    make_scan,
    make_shipment,
    write_tables,
)
from waybill.plans.build import build_warehouse
from waybill.plans.housekeeping import expire_months
from waybill.plans.nightly import nightly_load
from waybill.plans.report_library import run_report_library
from waybill.quality.audit import QUALITY_REPORT
from waybill.quality.rules import DataQualityError
from waybill.rollup.reconcile import rollup_staleness
from waybill.rollup.throughput import THROUGHPUT
from waybill.sources.tables import (
    CARRIERS,
    CUSTOMERS,
    LANDED_CUSTOMERS,
    LANDED_SCANS,
    LANDED_SHIPMENTS,
    SCANS,
    SHIPMENTS,
    Table,
)
from waybill.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def messy(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **MessyData(seed=4).tables())


def collect_tables(spark, warehouse_path: str, *tables: Table) -> list[list[tuple]]:
    return [values(Warehouse(spark, warehouse_path).read(table)) for table in tables]


@pytest.mark.parametrize(
    "stop", [SCANS.quarantine, SCANS], ids=lambda table: table.name
)
def test_resumed_build_skips_completed_steps_and_matches_uninterrupted_run(
    spark, messy, target, tmp_path, stop
):
    with stopped_before_publishing(stop.name):
        build_warehouse(spark, messy, target)
    baseline_path = str(tmp_path / "unbroken")
    assert values(build_warehouse(spark, messy, target)) == values(
        build_warehouse(spark, messy, baseline_path)
    )
    build_warehouse(spark, messy, target)
    assert set(count_table_versions(target).values()) == {1}
    output_tables = (
        SHIPMENTS,
        SCANS,
        THROUGHPUT,
        SHIPMENTS.quarantine,
        SCANS.quarantine,
    )
    assert collect_tables(spark, target, *output_tables) == collect_tables(
        spark, baseline_path, *output_tables
    )


def test_invalid_dimension_fails_build_before_any_table_is_written(
    spark, tables, target
):
    with pytest.raises(DataQualityError):
        build_warehouse(
            spark,
            tables(
                dim_carrier=[make_carrier(1), make_carrier(1)],
                fact_shipment=[make_shipment(1)],
            ),
            target,
        )
    assert count_table_versions(target) == {}


def test_build_quarantines_scans_of_rejected_shipments_and_fills_defaults(
    spark, tables, target
):
    source = tables(
        fact_shipment=[make_shipment(1), make_shipment(2, zone_count=0)],
        fact_scan_event=[make_scan(1, 1, 1), make_scan(2, 2, 1)],
        dim_carrier=[make_carrier(1, is_active=None)],
    )
    build_warehouse(spark, source, target)
    warehouse = Warehouse(spark, target)
    assert values(warehouse.read(SCANS.quarantine), "scan_id", "reasons") == [
        (2, "shipment_exists")
    ]
    assert values(warehouse.read(CARRIERS), "is_active") == [(True,)]


def test_nightly_load_interrupted_at_each_step_matches_uninterrupted_run(
    spark, messy, target, tmp_path
):
    baseline_path = str(tmp_path / "unbroken")
    for warehouse_path in (target, baseline_path):
        build_warehouse(spark, messy, warehouse_path)
    nightly_load(spark, messy, baseline_path)
    step_tables = (CUSTOMERS, SHIPMENTS, THROUGHPUT, QUALITY_REPORT)
    for table in step_tables:
        with stopped_before_publishing(table.name):
            nightly_load(spark, messy, target)
    versions = count_table_versions(target)
    nightly_load(spark, messy, target)

    assert count_table_versions(target) == {**versions, QUALITY_REPORT.name: 1}
    output_tables = (
        *step_tables,
        SCANS,
        *(
            feed.quarantine
            for feed in (LANDED_CUSTOMERS, LANDED_SHIPMENTS, LANDED_SCANS)
        ),
    )
    assert collect_tables(spark, target, *output_tables) == collect_tables(
        spark, baseline_path, *output_tables
    )
    assert rollup_staleness(spark, target).isEmpty()


def test_nightly_steps_read_upstream_output_and_do_not_reuse_ids(spark, tables, target):
    source = tables(
        fact_shipment=[make_shipment(1, customer_key=500)],
        fact_scan_event=[make_scan(30, parcel=70, sequence=1)],
        landed_customers=[make_customer_change(1, 99)],
        landed_shipments=[
            record(1, "NEW", customer_code="M99"),
            record(2, "OLD", landed_at=utc_datetime("2025-11-30")),
        ],
        landed_scans=[make_message(1, payload(tracking_number="NEW"))],
    )
    assert set(
        values(
            nightly_load(spark, source, target, landed_since="2025-12-01"),
            "landed_rejected",
        )
    ) == {(0,)}
    warehouse = Warehouse(spark, target)
    assert values(warehouse.read(SHIPMENTS), "shipment_id", "customer_key") == [
        (1, 500),
        (71, 501),
    ]
    assert values(warehouse.read(SCANS), "scan_id", "shipment_id") == [
        (30, 70),
        (31, 71),
    ]
    assert values(
        warehouse.read(QUALITY_REPORT).filter("NOT passed"), "check_name"
    ) == [("orphan_scans",)]


def test_retention_recovers_from_failures_and_rewrites_only_partition_with_trailing_scans(
    spark, tables, target
):
    source = tables(
        fact_shipment=[
            make_shipment(1, "2023-12-31"),
            make_shipment(2, "2024-01-01"),
            make_shipment(3, "2024-02-01"),
        ],
        fact_scan_event=[
            *make_journey_scans(1, [1, 2], "2023-12-31", hours_apart=30),
            *make_journey_scans(2, [1, 2], "2024-01-01"),
            *make_journey_scans(3, [1, 2], "2024-02-01"),
            make_scan(9, parcel=9, sequence=1, when="2024-01-05"),
        ],
    )
    warehouse = Warehouse.arranged(spark, source, target, SHIPMENTS, SCANS)
    partitions_before = {
        fact: set(warehouse.stored(fact).version.folders) for fact in (SHIPMENTS, SCANS)
    }
    for table, after_versions in ((SCANS, 1), (SHIPMENTS, 0), (THROUGHPUT, 0)):
        with stopped_before_publishing(table.name, after_versions):
            expire_months(spark, source, target)
    expire_months(spark, source, target)

    assert values(warehouse.read(SCANS).select("shipment_id").distinct()) == [
        (2,),
        (3,),
        (9,),
    ]
    assert warehouse.stored(SHIPMENTS).months == [202401, 202402]
    assert values(warehouse.read(THROUGHPUT), "year", "month") == [(2024, 1), (2024, 2)]
    partitions_after = {
        fact: set(warehouse.stored(fact).version.folders) for fact in partitions_before
    }
    assert [
        path[-6:]
        for fact in partitions_before
        for path in partitions_after[fact] - partitions_before[fact]
    ] == ["202401"]
    versions = count_table_versions(target)
    assert set(values(expire_months(spark, source, target), "rows_dropped")) == {(0,)}
    assert count_table_versions(target) == versions


def test_retention_rejects_mid_month_cutoff(spark, tables):
    with pytest.raises(ValueError, match="start of a UTC month"):
        expire_months(spark, tables(), cutoff="2024-01-15")


def test_single_report_with_custom_date_range_overwrites_previous_run(
    spark, tables, target
):
    source = tables(
        fact_shipment=[
            make_shipment(1, "2023-05-01"),
            make_shipment(2, "2025-01-01"),
            make_shipment(3, "2025-02-01"),
        ]
    )
    report_name = "carrier_monthly_trend"
    assert values(run_report_library(spark, source, target, report=report_name)) == [
        (report_name, 2)
    ]
    rerun_df = run_report_library(
        spark, source, target, report=report_name, start="2023-01-01", end="2024-01-01"
    )
    assert values(rerun_df) == [(report_name, 1)]
    assert count_table_versions(target) == {report_name: 2}
    with pytest.raises(ValueError, match="no report 'sales'"):
        run_report_library(spark, source, target, report="sales")


def test_report_library_stops_at_first_failure(spark, tables, target):
    with stopped_before_publishing("carrier_monthly_trend"):
        run_report_library(spark, tables(), target)
    assert count_table_versions(target) == {"carrier_sla": 1}
