"""Tests for shipment corrections and the shipment change feed."""

from __future__ import annotations

import pytest

from tests.compare import values
from tests.faults import count_table_versions, stopped_before_publishing
from tests.messy import MessyData
from tests.rows import DAY, utc_datetime, record, make_scan, make_shipment
from waybill.loading.corrections import close_delivered_parcels, repair_date_keys
from waybill.loading.repair import remove_double_loads
from waybill.loading.shipments import upsert_shipments
from waybill.lookups.changes import shipment_changes
from waybill.rollup.throughput import THROUGHPUT, daily_facility_throughput
from waybill.sources.tables import SHIPMENTS
from waybill.sources.warehouse import Warehouse


def test_date_key_repair_updates_rollup_after_interrupted_run(spark, tables, target):
    source = tables(
        fact_shipment=[
            make_shipment(1, date_key=20241231),
            make_shipment(2, "2026-01-01", date_key=20251231),
        ]
    )
    warehouse = Warehouse.arranged(spark, source, target, SHIPMENTS)
    daily_facility_throughput(spark, source, target)
    with stopped_before_publishing(THROUGHPUT.name):
        repair_date_keys(spark, source, target)
    assert repair_date_keys(spark, source, target).isEmpty()
    assert values(warehouse.read(SHIPMENTS), "shipment_id", "date_key") == [
        (1, 20250310),
        (2, 20251231),
    ]
    assert values(warehouse.read(THROUGHPUT), "year", "month") == [
        (2025, 3),
        (2025, 12),
    ]


def test_closing_parcels_uses_earliest_valid_delivery_scan_and_is_idempotent(
    spark, tables, target
):
    statuses = ("in_transit", "delayed", "delivered", "lost")
    source = tables(
        fact_shipment=[
            make_shipment(shipment_id, hours=None, status=status)
            for shipment_id, status in enumerate(statuses)
        ],
        fact_scan_event=[
            make_scan(
                shipment_id * 10 + sequence,
                shipment_id,
                sequence,
                utc_datetime(DAY, hours=hours),
                "delivered",
            )
            for shipment_id in range(len(statuses))
            for sequence, hours in enumerate((-1, 9, 5), start=1)
        ],
    )
    close_delivered_parcels(spark, source, target)
    stored_rows = values(
        Warehouse(spark, target).read(SHIPMENTS),
        "shipment_id",
        "status",
        "delivered_at",
    )
    delivered_at = utc_datetime(DAY, hours=5)
    assert stored_rows == [
        (0, "delivered", delivered_at),
        (1, "delayed", delivered_at),
        (2, "delivered", delivered_at),
        (3, "lost", None),
    ]
    version_counts = count_table_versions(target)
    assert close_delivered_parcels(spark, source, target).isEmpty()
    assert count_table_versions(target) == version_counts


def test_change_feed_lists_changed_columns_and_skips_unchanged_partitions(
    spark, tables, target
):
    source = tables(
        fact_shipment=[
            make_shipment(1),
            make_shipment(2),
            make_shipment(3, tracking_number="T2"),
            make_shipment(4, "2024-05-01"),
        ],
        landed_shipments=[record(1, "T1", hours=None), record(2, "NEW")],
    )
    Warehouse.arranged(spark, source, target, SHIPMENTS)
    upsert_shipments(spark, source, target)
    remove_double_loads(spark, source, target)

    changes_df = shipment_changes(spark, target, since_version=1)
    assert values(
        changes_df, "shipment_id", "change", "changed_columns", "status", "version"
    ) == [
        (1, "updated", "delivered_at,status", "in_transit", 3),
        (3, "deleted", None, "delivered", 3),
        (5, "inserted", None, "delivered", 3),
    ]
    assert not any("month_key=202405" in file for file in changes_df.inputFiles())
    assert [
        shipment_changes(spark, target, since_version=version).count()
        for version in (0, None, 3)
    ] == [4, 1, 0]
    with pytest.raises(ValueError, match="has 3 versions"):
        shipment_changes(spark, target, since_version=4)


def test_applying_change_feed_to_snapshot_reproduces_fact_table(spark, tables, target):
    source = tables(**MessyData(seed=6).tables())
    warehouse = Warehouse.arranged(spark, source, target, SHIPMENTS)
    snapshot_df = warehouse.read(SHIPMENTS)
    for job in (repair_date_keys, close_delivered_parcels, remove_double_loads):
        job(spark, source, target)
    changes_df = shipment_changes(spark, target, since_version=1)
    upserts_df = changes_df.filter("change != 'deleted'").select(*SHIPMENTS.columns)
    merged_df = snapshot_df.join(changes_df, "shipment_id", "left_anti").unionByName(
        upserts_df
    )
    assert values(merged_df) == values(warehouse.read(SHIPMENTS))
