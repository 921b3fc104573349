"""Check that successive jobs on a persistent warehouse do not lose, revert or corrupt each other's changes."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import values
from tests.faults import counting_work, count_table_versions, stopped_before_publishing
from tests.rows import (
    DAY,
    utc_datetime,
    make_customer,
    make_facility,
    make_message,
    payload,
    record,
    make_scan,
    make_shipment,
    write_rows,
)
from waybill.loading.bulk import load_shipments_monthly
from waybill.loading.corrections import close_delivered_parcels
from waybill.loading.deliveries import CONSUMED_FILES, PendingFiles
from waybill.loading.repair import remove_double_loads
from waybill.loading.shipments import upsert_shipments
from waybill.plans.build import build_warehouse
from waybill.plans.housekeeping import expire_months
from waybill.plans.nightly import nightly_load
from waybill.quality.rules import DataQualityError
from waybill.rollup.reconcile import rollup_staleness
from waybill.rollup.throughput import THROUGHPUT
from waybill.sources.tables import (
    LANDED_SCANS,
    LANDED_SHIPMENTS,
    SCANS,
    SHIPMENTS,
    Table,
)
from waybill.sources.warehouse import Warehouse
from waybill.synthetic.facts import synthetic_scans


def write_feed_file(source: str, feed: Table, name: str, *rows: dict) -> None:
    write_rows(
        Path(source, f"{feed.name}.parquet", f"{name}.parquet"), feed, list(rows)
    )


def test_nightly_loads_do_not_reuse_ids_or_revert_changes_and_rebuild_is_rejected(
    spark, tables, target
):
    first_batch = [record(1, "OPEN", hours=None), record(2, "OLD", "2023-05-01")]
    source = tables(
        fact_shipment=[make_shipment(1), make_shipment(20, weight_grams=0)],
        fact_scan_event=[make_scan(1, 1, 1), make_scan(50, 30, 1)],
        landed_shipments=first_batch,
        landed_scans=[
            make_message(1, payload(tracking_number="OPEN", scan_type="delivered")),
            make_message(2, None),
        ],
    )
    build_warehouse(spark, source, target)
    warehouse = Warehouse.for_job(spark, source, target)
    nightly_load(spark, source, target)
    assert values(warehouse.read(SHIPMENTS), "shipment_id") == [(1,), (31,), (32,)]
    assert values(warehouse.read(SCANS), "scan_id") == [(1,), (51,)]
    assert close_delivered_parcels(spark, target, target).count() == 1
    expire_months(spark, target, target)

    write_feed_file(
        source, LANDED_SHIPMENTS, "second", record(3, "SECOND"), *first_batch
    )
    with stopped_before_publishing(CONSUMED_FILES.name):
        nightly_load(spark, source, target)
    write_feed_file(source, LANDED_SHIPMENTS, "third", record(4, "THIRD"))
    pending_files = PendingFiles(warehouse, LANDED_SHIPMENTS, LANDED_SCANS)
    assert sorted(
        Path(file).stem for file in pending_files.read(LANDED_SHIPMENTS).inputFiles()
    ) == ["second", "third"]
    assert pending_files.read(LANDED_SCANS).inputFiles() == []
    assert set(values(nightly_load(spark, source, target), "landed_rejected")) == {(0,)}

    assert values(
        warehouse.read(SHIPMENTS).filter("tracking_number != 'OPEN'"), "shipment_id"
    ) == [(1,), (33,), (34,)]
    closed_df = warehouse.read(SHIPMENTS).filter("tracking_number = 'OPEN'")
    assert values(closed_df, "status", "delivered_at") == [
        ("delivered", utc_datetime(DAY, hours=12))
    ]
    assert rollup_staleness(spark, target).isEmpty()

    version_counts = count_table_versions(target)
    for rebuild in (build_warehouse, load_shipments_monthly):
        with pytest.raises(FileExistsError, match="a rebuild would lose"):
            rebuild(spark, source, target)
    assert count_table_versions(target) == version_counts


def test_reload_restores_expired_months(spark, tables, target):
    source = tables(fact_shipment=[make_shipment(1, "2023-05-01"), make_shipment(2)])
    initial_result = values(load_shipments_monthly(spark, source, target))
    expire_months(spark, source, target)
    assert values(load_shipments_monthly(spark, source, target)) == initial_result
    assert values(Warehouse(spark, target).read(THROUGHPUT), "year") == [
        (2023,),
        (2025,),
    ]


@pytest.mark.parametrize("remove", [remove_double_loads, expire_months])
def test_deleted_id_is_tracked_without_table_scan_and_not_reused(
    spark, tables, target, remove
):
    source = tables(
        fact_shipment=[
            make_shipment(1),
            make_shipment(9, "2023-05-01", tracking_number="T1"),
        ]
    )
    remove(spark, source, target)
    with counting_work(spark) as metrics:
        assert Warehouse(spark, target).highest_id("shipment_id", SHIPMENTS, SCANS) == 9
    assert metrics.rows_read == 0
    merged_df = upsert_shipments(
        spark, tables(landed_shipments=[record(1, "NEW")]), target
    )
    assert values(merged_df, "shipment_id") == [(1,), (10,)]


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        (
            {"dim_customer": [make_customer(1), make_customer(2, customer_code="M1")]},
            "unique by customer_code",
        ),
        ({"dim_facility": [make_facility(1, capacity_per_day=0)]}, "capacity_positive"),
    ],
)
def test_build_rejects_invalid_dimension(spark, tables, target, rows, complaint):
    with pytest.raises(DataQualityError, match=complaint):
        build_warehouse(spark, tables(**rows), target)
    assert not count_table_versions(target).keys() & {*rows, SHIPMENTS.name}


def test_synthetic_scan_ids_raise_on_overflow(spark, tables):
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        synthetic_scans(spark, tables(fact_shipment=[make_shipment(2**60)])).collect()
