"""Tests for data quality checks: each injected violation must fail only the corresponding check."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tests.compare import values
from tests.rows import (
    DAY,
    utc_datetime,
    make_customer,
    make_facility,
    make_journey_scans,
    make_message,
    payload,
    make_scan,
    make_shipment,
)
from waybill.jobs import JOBS
from waybill.quality.arrivals import feed_lag, volume_anomalies
from waybill.quality.audit import quality_gate, quality_report
from waybill.quality.checks import sequence_gaps
from waybill.quality.constraints import rule_scorecard
from waybill.quality.profile import profile_columns, table_sizes
from waybill.quality.rules import DataQualityError
from waybill.rollup.throughput import daily_facility_throughput
from waybill.sources.tables import SCANS, SHIPMENTS
from waybill.sources.warehouse import Warehouse

VIOLATION_CASES = {
    "orphan_carriers": ([make_shipment(2, carrier_key=99)], []),
    "orphan_scans": ([], [make_scan(1, 9, 1)]),
    "negative_transit": ([make_shipment(2, hours=-1)], []),
    "status_mismatch": ([make_shipment(2, status="in_transit")], []),
    "duplicate_tracking": ([make_shipment(2, tracking_number="T1")], []),
    "sequence_gaps": ([], [make_scan(1, 1, 5)]),
    "date_key_mismatch": ([make_shipment(2, date_key=20250311)], []),
    "rollup_staleness": ([make_shipment(2, origin_facility_key=99)], []),
}


@pytest.fixture
def with_faults(tables):
    """Return a factory that writes a valid shipment whose scans span a month boundary, plus the named violations."""

    def write_source(*check_names: str) -> str:
        shipments = [
            make_shipment(1, "2025-06-30"),
            *(row for name in check_names for row in VIOLATION_CASES[name][0]),
        ]
        scans = [
            *make_journey_scans(1, [1, 3, 2], "2025-06-30", 20),
            *(row for name in check_names for row in VIOLATION_CASES[name][1]),
        ]
        return tables(fact_shipment=shipments, fact_scan_event=scans)

    return write_source


def test_clean_tables_pass_quality_gate(spark, with_faults):
    assert values(quality_gate(spark, with_faults())) == [
        (name, 0, True) for name in sorted(VIOLATION_CASES)
    ]


@pytest.mark.parametrize("name", VIOLATION_CASES)
def test_violation_fails_only_corresponding_check(spark, with_faults, name):
    assert values(quality_report(spark, with_faults(name)).filter("NOT passed")) == [
        (name, 1, False)
    ]


@pytest.mark.parametrize(
    "name", [name for name in VIOLATION_CASES if name != "rollup_staleness"]
)
def test_check_job_returns_violating_row(spark, with_faults, name):
    assert JOBS[name](spark, with_faults(name)).count() == 1


def test_quality_gate_runs_all_checks_before_failing(spark, with_faults):
    with pytest.raises(
        DataQualityError, match=r"^2 of .* orphan_carriers \(1\), sequence_gaps \(1\)"
    ):
        quality_gate(spark, with_faults("orphan_carriers", "sequence_gaps"))


def test_quality_gate_detects_stale_rollup(spark, tables, with_faults, target):
    daily_facility_throughput(spark, tables(), target)
    with pytest.raises(DataQualityError, match="rollup_staleness"):
        quality_gate(spark, with_faults(), target, as_stored=True)


def test_sequence_gap_masked_by_duplicate_is_detected(spark, tables):
    scans = [
        make_scan(scan_id, 1, sequence) for scan_id, sequence in enumerate([1, 2, 2, 4])
    ]
    assert values(sequence_gaps(spark, tables(fact_scan_event=scans))) == [
        (1, 4, 1, 4, 3, False)
    ]


def test_scorecard_counts_nulls_and_rule_violations_in_every_table(spark, tables):
    source = tables(
        fact_shipment=[
            make_shipment(1, tracking_number=None, weight_grams=None),
            make_shipment(2, hours=None, weight_grams=0),
        ],
        dim_facility=[
            make_facility(1, capacity_per_day=0, country_code="XAA"),
            make_facility(2, facility_type="Hub"),
        ],
        dim_customer=[
            make_customer(1, segment="retail"),
            make_customer(2, segment="retail"),
        ],
    )
    assert values(rule_scorecard(spark, source).filter("violations > 0")) == [
        ("dim_customer", "segment_known", 2, 2),
        ("dim_facility", "capacity_positive", 1, 2),
        ("dim_facility", "country_code_fits", 1, 2),
        ("dim_facility", "facility_type_known", 1, 2),
        ("fact_shipment", "tracking_number_present", 1, 2),
        ("fact_shipment", "weight_grams_present", 1, 2),
        ("fact_shipment", "weight_positive", 1, 2),
    ]


def test_feed_lag_deduplicates_messages_and_counts_clock_skew_separately(spark, tables):
    scan_times = [
        utc_datetime(DAY, hours=13 - lag_hours).isoformat()
        for lag_hours in (-1, 2, 24, 25)
    ]
    messages = [
        make_message(message_id, payload(scanned_at=timestamp))
        for message_id, timestamp in enumerate(scan_times)
    ]
    lag_df = feed_lag(
        spark, tables(landed_scans=[*messages, messages[3], make_message(9, None)])
    )
    assert values(
        lag_df, "arrivals", "repeats", "untimed", "early", "late", "median_hours"
    ) == [(5, 1, 1, 1, 1, 13.0)]


def test_volume_anomalies_flag_drop_and_surge_but_not_weekends_or_peak_season(
    spark, tables
):
    drop_date = date(2023, 10, 25)
    surge_date = date(2023, 11, 7)
    end_date = date(2023, 11, 10)
    days = [end_date - timedelta(offset) for offset in range(60)]
    volumes = {
        day: (21 if day.weekday() > 4 else 60) * (2 if day.month == 11 else 1)
        for day in days
    }
    volumes |= {drop_date: 0, surge_date: 240}
    ship_dates = [str(day) for day, volume in volumes.items() for _ in range(volume)]
    anomalies_df = volume_anomalies(
        spark,
        tables(fact_shipment=[make_shipment(*args) for args in enumerate(ship_dates)]),
    )
    post_warmup_df = anomalies_df.filter(
        anomalies_df.full_date.between(days[-1] + timedelta(28), end_date)
    )
    assert values(post_warmup_df, "full_date", "anomaly") == [
        (drop_date, "drop"),
        (surge_date, "surge"),
    ]


def test_column_profile_counts_nulls_and_adjacent_negative_and_extreme_values(spark):
    rows = [
        (-1, Decimal("-0.05"), None),
        (63, Decimal(0), None),
        (-(2**63), None, None),
        (0, Decimal(0), None),
    ]
    assert values(
        profile_columns(
            spark.createDataFrame(rows, "id bigint, cost decimal(10,2), note string")
        )
    ) == [
        ("cost", 4, 1, 2, "-0.05", "0.00"),
        ("id", 4, 0, 4, str(-(2**63)), "63"),
        ("note", 4, 4, 0, None, None),
    ]


def test_table_sizes_count_current_data_files_once(spark, tables, target, configure):
    configure({"spark.sql.sources.fileCompressionFactor": 3})
    source = tables(
        fact_shipment=[
            make_shipment(1, "2025-01-01"),
            make_shipment(2),
            make_shipment(3),
        ]
    )
    Warehouse.arranged(spark, source, target, SHIPMENTS, SCANS).stored(
        SHIPMENTS
    ).publish(dropping=[202501])
    march_bytes = sum(
        file.stat().st_size
        for file in Path(target).glob("*/*/month_key=202503/*.parquet")
    )
    sizes = values(table_sizes(spark, target), "table_name", "row_count", "size_bytes")
    assert sizes == [(SCANS.name, 0, 0), (SHIPMENTS.name, 2, march_bytes)]
