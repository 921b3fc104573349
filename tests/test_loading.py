"""Tests for load jobs: validation, partition rewrites, and idempotent reruns after a failure."""

from __future__ import annotations

from datetime import date
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.compare import values
from tests.faults import count_table_versions, stopped_before_publishing
from tests.messy import MessyData
from tests.rows import (
    DAY,
    utc_datetime,
    make_carrier,
    make_customer_change,
    make_journey_scans,
    make_message,
    payload,
    record,
    make_scan,
    make_shipment,
)
from waybill.loading.bulk import load_scans_monthly, load_shipments_monthly
from waybill.loading.customers import overwrite_customers
from waybill.loading.dimensions import overwrite_dimension
from waybill.loading.repair import remove_double_loads
from waybill.loading.scans import (
    STAGED_SCANS,
    append_landed_scans,
    parse_scan_messages,
    retry_quarantined_scans,
)
from waybill.loading.shipments import (
    LOADABLE_SHIPMENTS,
    retry_quarantined_shipments,
    upsert_shipments,
    validate_landed_shipments,
)
from waybill.loading.staging import STAGED_FILES, MALFORMED_LINES, stage_shipment_files
from waybill.loading.versioned import CUSTOMER_HISTORY, customer_history
from waybill.quality.rules import DataQualityError
from waybill.sources.csv_drops import CSV_OPTIONS
from waybill.sources.tables import (
    CARRIERS,
    CUSTOMERS,
    DIMENSIONS,
    FACILITIES,
    LANDED_CUSTOMERS,
    LANDED_SCANS,
    LANDED_SHIPMENTS,
    SCANS,
    SHIPMENTS,
)
from waybill.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, target) -> Warehouse:
    return Warehouse(spark, target)


def test_bulk_load_quarantines_with_all_reasons_and_is_idempotent(
    spark, tables, target, warehouse
):
    invalid_rows = [
        make_shipment(2, "2026-01-01", date_key=20251231),
        make_shipment(3, carrier_key=99, weight_grams=0),
    ]
    source = tables(fact_shipment=[make_shipment(1, hours=None), *invalid_rows])
    load_shipments_monthly(spark, source, target)
    versions = count_table_versions(target)
    load_shipments_monthly(spark, source, target)
    assert count_table_versions(target) == versions
    assert values(warehouse.read(SHIPMENTS), "shipment_id") == [(1,)]
    assert values(warehouse.read(SHIPMENTS.quarantine), "shipment_id", "reasons") == [
        (2, "month_declared"),
        (3, "carrier_key_exists,weight_positive"),
    ]


def test_valid_row_is_loaded_when_rejected_row_has_same_id(
    spark, tables, target, warehouse
):
    source = tables(
        fact_shipment=[
            make_shipment(1),
            make_shipment(1, weight_grams=0),
            make_shipment(2, shipment_id=None),
        ]
    )
    load_shipments_monthly(spark, source, target)
    assert values(warehouse.read(SHIPMENTS), "shipment_id", "weight_grams") == [
        (1, 1000)
    ]
    assert values(warehouse.read(SHIPMENTS.quarantine), "reasons") == [
        ("values_present",),
        ("weight_positive",),
    ]


def test_partition_range_is_configurable_and_scans_get_three_extra_months(
    spark, tables
):
    april = "2025-04-01"
    source = tables(
        fact_shipment=[make_shipment(1), make_shipment(2, april)],
        fact_scan_event=[make_scan(1, 1, 1, april)],
    )
    partition_range = {"first_month": "2025-02-20", "month_count": 2}
    assert values(
        load_shipments_monthly(spark, source, **partition_range),
        "partition_name",
        "month_end",
        "shipments",
    ) == [
        ("fact_shipment_2025_02", date(2025, 3, 1), 0),
        ("fact_shipment_2025_03", date(2025, 4, 1), 1),
    ]
    months = values(
        load_scans_monthly(spark, source, **partition_range),
        "month_start",
        "trailing_scans",
    )
    assert months == [(date(2025, month, 1), int(month == 4)) for month in range(2, 7)]


@pytest.mark.parametrize("load", [load_shipments_monthly, load_scans_monthly])
def test_strict_load_writes_nothing_unless_all_rows_are_valid(
    spark, tables, target, load
):
    shipments = [make_shipment(1), make_shipment(2, status="Lost")]
    scans = [make_scan(1, 1, 1), make_scan(2, 9, 1)]
    invalid_source = tables(fact_shipment=shipments, fact_scan_event=scans)
    with pytest.raises(DataQualityError, match="row 2 breaks"):
        load(spark, invalid_source, target, strict=True)
    assert not Path(target).exists()
    valid_source = tables(
        fact_shipment=[make_shipment(1)], fact_scan_event=[make_scan(1, 1, 1)]
    )
    assert (
        load(spark, valid_source, target, strict=True).filter("rejected > 0").isEmpty()
    )


def test_validation_splits_records_into_loadable_and_quarantined(
    spark, tables, target, warehouse
):
    invalid_record = record(2, "B", hours=-1, carrier_code="c1", remark="kept whole")
    validate_landed_shipments(
        spark,
        tables(
            landed_shipments=[
                record(1, "A", dest_code="F5"),
                invalid_record,
                invalid_record,
            ]
        ),
        target,
    )
    loadable = values(
        warehouse.read(LOADABLE_SHIPMENTS), "record_id", "dest_facility_key", "date_key"
    )
    assert loadable == [(1, 5, 20250310)]
    quarantined = values(
        warehouse.read(LANDED_SHIPMENTS.quarantine), "carrier_code", "remark", "reasons"
    )
    assert quarantined == [("c1", "kept whole", "unknown_code,negative_transit")]


@pytest.fixture
def landed_corrections(tables, warehouse) -> str:
    """Seed one shipment in each of four months and return a source with a feed of corrections.

    The feed resends one shipment unchanged, moves one to another month, marks one as lost and adds a new one.
    """
    existing = [make_shipment(month, f"2025-{month:02d}-10") for month in (1, 2, 3, 4)]
    landed = [
        record(1, "T1", "2025-01-10"),
        record(2, "T2", "2025-06-10"),
        record(3, "T3", "2025-03-10", hours=None, status="lost"),
        record(4, "T3", "2025-03-10", changed_at=utc_datetime("2025-01-01")),
        record(5, "NEW", "2025-04-10"),
    ]
    source = tables(fact_shipment=existing, landed_shipments=landed)
    Warehouse.arranged(warehouse.spark, source, warehouse.folder.path, SHIPMENTS)
    return source


def test_upsert_rewrites_only_changed_partitions(
    spark, landed_corrections, target, warehouse
):
    partitions_before = set(warehouse.stored(SHIPMENTS).version.folders)
    result_df = upsert_shipments(spark, landed_corrections, target)
    assert values(result_df, "shipment_id", "status", "action") == [
        (1, "delivered", "updated"),
        (2, "delivered", "updated"),
        (3, "lost", "updated"),
        (4, "delivered", "kept"),
        (5, "delivered", "inserted"),
    ]
    updated_table = warehouse.stored(SHIPMENTS)
    assert sorted(
        path[-6:] for path in partitions_before & set(updated_table.version.folders)
    ) == ["202501", "202504"]
    assert updated_table.months == [202501, 202503, 202504, 202506]


def test_upsert_recovers_from_failure_and_is_idempotent(
    spark, landed_corrections, target, warehouse
):
    with stopped_before_publishing(SHIPMENTS.name):
        upsert_shipments(spark, landed_corrections, target)
    upsert_shipments(spark, landed_corrections, target)
    versions = count_table_versions(target)
    upsert_shipments(spark, landed_corrections, target)
    assert count_table_versions(target) == versions
    assert values(warehouse.read(SHIPMENTS)) == values(
        upsert_shipments(spark, landed_corrections).drop("action")
    )


# Intentionally malformed test payloads.
MALFORMED = [
    None,
    "",
    "null",
    "[]",
    payload()[:-1],
    payload(device={"unit": "U"})[:-4],
    payload() + payload(),
    f"{payload()},{payload()}",
    f"[{payload()}]",
    payload().replace('"', "'"),
    payload(extra=float("nan")),
    payload(tracking_number=123),
    payload(facility_code=None),
    payload(scan_type={"name": "arrived"}),
    *(payload(scan_sequence=value) for value in (0, 32768, 10**30, 1.0, "1", True)),
    *(
        payload(scanned_at=timestamp)
        for timestamp in (
            "2025-03-10T12:00:00",
            "2025-03-10 12:00:00Z",
            "2025-02-29T12:00:00Z",
            "2025-03-10T24:00:00Z",
            "2025-03-10T12:00:00.1234567Z",
            "2025-03-10T12:00:00+0100",
            "2025-03-10T12:00:00+01:60",
            "2025-03-10T12:00:00Z\n",
        )
    ),
]


@pytest.mark.parametrize(
    ("job", "feed", "table"),
    [
        (upsert_shipments, LANDED_SHIPMENTS, SHIPMENTS),
        (overwrite_customers, LANDED_CUSTOMERS, CUSTOMERS),
    ],
    ids=["shipments", "merchants"],
)
def test_out_of_order_incremental_loads_match_full_load(
    spark, tables, target, warehouse, job, feed, table
):
    rows_by_table = MessyData(seed=6).tables()
    for batch in (1, 0):
        job(
            spark,
            tables(**{**rows_by_table, feed.name: rows_by_table[feed.name][batch::2]}),
            target,
        )
    data_columns = table.columns[1:]
    assert values(warehouse.read(table), *data_columns) == values(
        job(spark, tables(**rows_by_table)), *data_columns
    )


def test_retry_loads_quarantined_shipment_once_customer_exists(
    spark, tables, target, warehouse
):
    landed = [
        record(1, "WAITS", customer_code="M99"),
        record(2, "OVERTAKEN", customer_code="M99"),
        record(3, "OVERTAKEN"),
        record(4, "BROKEN", weight_grams=0),
    ]
    upsert_shipments(spark, tables(landed_shipments=landed), target)
    source = tables(landed_customers=[make_customer_change(1, 99)])
    Warehouse.for_job(spark, source, target).adopt(*DIMENSIONS)
    overwrite_customers(spark, source, target)
    assert values(retry_quarantined_shipments(spark, target), "record_id") == [
        (1,),
        (2,),
    ]
    assert values(warehouse.read(SHIPMENTS), "tracking_number", "customer_key") == [
        ("OVERTAKEN", 1),
        ("WAITS", 21),
    ]
    assert values(warehouse.read(LANDED_SHIPMENTS.quarantine), "record_id") == [(4,)]


def test_malformed_messages_are_quarantined_with_their_payload(
    spark, tables, target, warehouse
):
    valid_payload = f' {payload(scanned_at=f"{DAY}T17:45:00.5+05:45", remark="ä", device={"unit": 7}, extra=[1])}\n'
    landed = [
        make_message(message_id, text)
        for message_id, text in enumerate([*MALFORMED, valid_payload])
    ]
    parse_scan_messages(spark, tables(landed_scans=landed), target)
    assert values(
        warehouse.read(LANDED_SCANS.quarantine), "message_id", "payload"
    ) == list(enumerate(MALFORMED))
    staged = values(warehouse.read(STAGED_SCANS), "scanned_at", "remark", "device_unit")
    assert staged == [(utc_datetime(DAY, hours=12, seconds=0.5), "ä", None)]


def test_only_whitespace_is_allowed_after_json_object(spark, tables):
    # Synthetic suffixes; all but the first make the payload malformed.
    suffixes = [" \n", "]", ",", ",null]", ',{"_checksum":0}]', payload(), "// note"]
    source = tables(
        landed_scans=[
            make_message(message_id, payload() + suffix)
            for message_id, suffix in enumerate(suffixes)
        ]
    )
    assert values(
        parse_scan_messages(spark, source).filter("well_formed"), "message_id"
    ) == [(0,)]


def test_parser_tolerates_extra_device_fields_and_unexpected_device_types(
    spark, tables
):
    # Synthetic values for the device field.
    devices = [
        '{"firmware": 1, "unit": "U", "firmware": 2}',
        '"U"',
        '[{"unit": "U"}]',
        "7",
        '""',
        '{"unit": ["U"]}',
    ]
    landed = [
        make_message(message_id, f'{{"device": {device}, {payload()[1:]}')
        for message_id, device in enumerate(devices)
    ]
    parsed = values(
        parse_scan_messages(spark, tables(landed_scans=landed)),
        "message_id",
        "well_formed",
        "device_unit",
    )
    assert parsed == [
        (message_id, True, None if message_id else "U")
        for message_id in range(len(devices))
    ]


def test_scans_are_appended_exactly_once_after_failure(
    spark, tables, target, warehouse
):
    landed = [
        make_message(1, payload(scan_sequence=1)),
        make_message(2, payload(scan_sequence=2), received="2025-03-12"),
        make_message(3, payload(scan_sequence=2), received="2025-03-11"),
        make_message(4, payload(tracking_number="t1")),
        make_message(5, payload(tracking_number="t1", scan_type="ARRIVED")),
        make_message(6, "PING"),
    ]
    shipments = [make_shipment(1), make_shipment(2, tracking_number="T1")]
    source = tables(
        fact_shipment=shipments,
        fact_scan_event=[make_scan(40, 1, 1)],
        landed_scans=landed,
    )
    with stopped_before_publishing(SCANS.name):
        append_landed_scans(spark, source, target)
    outcomes = [
        outcome
        for _, outcome in values(
            append_landed_scans(spark, source, target), "message_id", "outcome"
        )
    ]
    assert outcomes == [
        "already_stored",
        "repeat",
        "appended",
        "unknown_parcel",
        "invalid",
        "malformed",
    ]
    append_landed_scans(spark, source, target)
    assert values(warehouse.read(SCANS), "scan_id", "shipment_id", "scan_sequence") == [
        (40, 1, 1),
        (41, 1, 2),
    ]
    assert values(warehouse.read(LANDED_SCANS.quarantine), "message_id") == [
        (4,),
        (5,),
        (6,),
    ]


def test_retry_loads_quarantined_scan_once_shipment_exists(
    spark, tables, target, warehouse
):
    early_messages = [
        make_message(1, payload()),
        make_message(2, payload(tracking_number="T2")),
        make_message(3, None),
    ]
    append_landed_scans(spark, tables(landed_scans=early_messages), target)
    next_source = tables(landed_shipments=[record(1, "T1")])
    upsert_shipments(spark, next_source, target)
    Warehouse.arranged(spark, next_source, target, FACILITIES)
    assert values(retry_quarantined_scans(spark, target)) == [
        (1, "appended"),
        (2, "unknown_parcel"),
    ]
    assert values(warehouse.read(LANDED_SCANS.quarantine), "message_id") == [(2,), (3,)]
    assert values(warehouse.read(SCANS), "shipment_id") == [(1,)]


def test_overwrite_customers_is_idempotent(spark, tables, target, warehouse):
    changes = [
        make_customer_change(1, 1, segment="enterprise"),
        make_customer_change(2, 77),
        make_customer_change(3, 2, country_code="X"),
    ]
    source = tables(landed_customers=changes)
    first_run_df = overwrite_customers(spark, source, target)
    assert values(
        first_run_df.filter("action != 'kept'"), "customer_key", "action"
    ) == [(1, "updated"), (21, "inserted")]
    assert values(overwrite_customers(spark, source, target).drop("action")) == values(
        first_run_df.drop("action")
    )
    assert warehouse.stored(CUSTOMERS).version.number == 1
    assert values(
        warehouse.read(LANDED_CUSTOMERS.quarantine), "change_id", "reasons"
    ) == [(3, "country_code:bad_type")]


def test_overwrite_dimension_upserts_by_natural_key_and_rejects_invalid_rows(
    spark, tables, target
):
    Warehouse.arranged(spark, tables(), target, CARRIERS)

    def overwrite_carriers(*carriers: dict) -> DataFrame:
        return overwrite_dimension(
            spark, tables(dim_carrier=list(carriers)), target, name="dim_carrier"
        )

    with pytest.raises(DataQualityError, match="transport_mode_known"):
        overwrite_carriers(make_carrier(1, transport_mode="pigeon"))
    with pytest.raises(DataQualityError, match="unique by carrier_code"):
        overwrite_carriers(make_carrier(1), make_carrier(2, carrier_code="C1"))
    merged_df = overwrite_carriers(
        make_carrier(70, carrier_code="C2", is_active=False),
        make_carrier(80, is_active=None),
    )
    assert values(merged_df, "carrier_key", "carrier_code", "is_active", "action") == [
        (1, "C1", True, "kept"),
        (2, "C2", False, "updated"),
        (3, "C3", True, "kept"),
        (4, "C80", True, "inserted"),
    ]


def test_late_arriving_change_renumbers_versions_but_preserves_surrogate_keys(
    spark, tables, target, warehouse
):
    def load_and_get_version_keys(*changes: dict) -> dict:
        customer_history(spark, tables(landed_customers=list(changes)), target)
        return dict(
            values(
                warehouse.read(CUSTOMER_HISTORY).filter("customer_code = 'M1'"),
                "segment",
                "version_key",
            )
        )

    segment_change = make_customer_change(1, 1, "2025-06-01", segment="enterprise")
    keys_before = load_and_get_version_keys(segment_change)
    assert load_and_get_version_keys(
        segment_change, make_customer_change(2, 1, "2025-01-01", segment="mid_market")
    ) == {**keys_before, "mid_market": 22}


def test_deduplication_recovers_from_failure_between_fact_writes_and_is_idempotent(
    spark, tables, target, warehouse
):
    shipments = [
        make_shipment(1),
        make_shipment(2, "2025-04-01", tracking_number="T1"),
        make_shipment(3),
    ]
    duplicate_orphans = [make_scan(90, 9, 1), make_scan(91, 9, 1)]
    source = tables(
        fact_shipment=shipments,
        fact_scan_event=make_journey_scans(1, [1, 2])
        + make_journey_scans(2, [1, 3])
        + duplicate_orphans,
    )
    Warehouse.arranged(spark, source, target, SHIPMENTS, SCANS)
    with stopped_before_publishing(SHIPMENTS.name):
        remove_double_loads(spark, source, target)
    remove_double_loads(spark, source, target)
    assert values(warehouse.read(SHIPMENTS), "shipment_id") == [(1,), (3,)]
    scan_shipment_ids = values(warehouse.read(SCANS), "scan_id", "shipment_id")
    assert scan_shipment_ids == [(90, 9), (91, 9), (1000, 1), (1001, 1), (2001, 1)]
    assert remove_double_loads(spark, source, target).isEmpty()


def test_csv_round_trip_is_lossless(spark, tables, tmp_path):
    special_chars = [
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        " ",
        "\t",
        "\0",
        "#",
        "N",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    remarks = [
        "".join(chars)
        for length in range(4)
        for chars in product(special_chars, repeat=length)
    ] + ["x" * 20_000]
    landed = [
        record(1000 + index, remark, remark=remark)
        for index, remark in enumerate(remarks)
    ]
    source = tables(
        landed_shipments=landed + MessyData(seed=3).tables()["landed_shipments"]
    )
    landed_df = Warehouse(spark, source).read(LANDED_SHIPMENTS)
    landed_df.repartition(3).write.options(**CSV_OPTIONS).csv(str(tmp_path / "drops"))
    assert values(
        stage_shipment_files(spark, str(tmp_path / "drops"), files_per_batch=2)
    ) == values(landed_df.distinct())


def _write_landing_csv(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([",".join(LANDED_SHIPMENTS.columns), *lines, ""]))


def _make_csv_line(record_id: object, weight: object = 1000) -> str:
    return f"{record_id},2025-12-15T00:00:00Z,,T1,,,C1,F1,F2,S1,M1,{weight},50.00,10.00,1,lost,"


def test_staging_quarantines_malformed_lines_and_ingests_each_file_once(
    spark, tmp_path, target, warehouse
):
    landing_dir = tmp_path / "drops"
    # The last three lines are intentionally malformed.
    _write_landing_csv(
        landing_dir / "monday" / "a.csv",
        _make_csv_line(1),
        _make_csv_line(2, weight="heavy"),
        "3,too,short",
        _make_csv_line(""),
    )
    with stopped_before_publishing(LANDED_SHIPMENTS.name):
        stage_shipment_files(spark, str(landing_dir), target)
    stage_shipment_files(spark, str(landing_dir), target)
    _write_landing_csv(
        landing_dir / "tuesday" / "b.csv", _make_csv_line(1), _make_csv_line(4)
    )
    for _ in range(2):
        assert values(
            stage_shipment_files(spark, str(landing_dir), target), "record_id"
        ) == [(1,), (4,)]
    assert values(warehouse.read(STAGED_FILES), "lines", "unfit_lines") == [
        (2, 0),
        (4, 3),
    ]
    malformed_lines = [
        line.strip() for (line,) in values(warehouse.read(MALFORMED_LINES), "line")
    ]
    assert (
        malformed_lines[:2] == [_make_csv_line(2, weight="heavy"), "3,too,short"]
        and len(malformed_lines) == 3
    )


def test_staging_rejects_file_with_reordered_columns(spark, tmp_path, target):
    (tmp_path / "drops").mkdir()
    (tmp_path / "drops" / "a.csv").write_text(
        f"{','.join(sorted(LANDED_SHIPMENTS.columns))}\n{_make_csv_line(1)}\n"
    )
    with pytest.raises(Exception, match="header"):
        stage_shipment_files(spark, str(tmp_path / "drops"), target)
