"""Tests that synthetic data is valid, deterministic and skewed as documented."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows, values
from tests.messy import MessyData
from tests.rows import DEFAULT_DIMENSIONS
from waybill.functions.times import hours_between
from waybill.plans.build import generate_warehouse
from waybill.quality.audit import quality_gate
from waybill.quality.checks import shipment_scan_agreement
from waybill.quality.constraints import (
    key_violations,
    reference_violations,
    rule_scorecard,
)
from waybill.reports.facilities import peak_season_effect
from waybill.sources.tables import CUSTOMERS, DATES, SCANS, SHIPMENTS
from waybill.sources.warehouse import Warehouse
from waybill.synthetic import dimensions, facts

NUM_PARCELS = 100_000


@pytest.fixture(scope="module")
def invented(spark, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("invented"))
    generate_warehouse(spark, warehouse_dir, shipments=NUM_PARCELS, facilities=5)
    return warehouse_dir


def test_synthetic_warehouse_passes_all_quality_checks(spark, invented):
    quality_gate(spark, invented, as_stored=True)
    assert reference_violations(spark, invented).isEmpty()
    assert shipment_scan_agreement(spark, invented).isEmpty()
    assert rule_scorecard(spark, invented).filter("violations > 0").isEmpty()
    assert key_violations(spark, invented).filter("surplus_rows > 0").isEmpty()


def test_facts_match_expected_distributions(spark, invented):
    warehouse = Warehouse(spark, invented)
    expected_fractions = {
        "carrier_key <= 2": 0.60,
        "carrier_key = 10": 0,
        "service_key = 1": 0.55,
        "status = 'delivered'": 0.885,
        "customer_key <= 50": 0.089,
        "origin_facility_key = dest_facility_key": 0,
        "zone_count = 1": 0.1,
    }
    actual_fractions = (
        warehouse.read(SHIPMENTS)
        .agg(
            *(F.avg(F.expr(condition).cast("int")) for condition in expected_fractions)
        )
        .first()
    )
    assert actual_fractions == pytest.approx(
        tuple(expected_fractions.values()), rel=0.03
    )
    assert warehouse.read(SCANS).count() / NUM_PARCELS == pytest.approx(5.2, abs=0.03)
    multipliers = [
        float(value)
        for (value,) in collect_rows(
            peak_season_effect(spark, invented), "peak_multiplier"
        )
    ]
    assert multipliers == pytest.approx([2] * 5, abs=0.1)


def test_delayed_transit_times_are_scaled_with_half_hour_precision(spark, invented):
    delayed = Warehouse(spark, invented).read(SHIPMENTS).filter("status = 'delayed'")
    transit_hours = {
        value
        for (value,) in collect_rows(
            delayed.select(hours_between("shipped_at", "delivered_at"))
        )
    }
    assert transit_hours == {2.5 * base_hours for base_hours in range(6, 97)}


def test_dimensions_have_expected_values(spark, invented):
    warehouse = Warehouse(spark, invented)
    assert values(warehouse.read(DATES)) == [
        tuple(day.values()) for day in DEFAULT_DIMENSIONS["dim_date"]
    ]
    segment_counts = Counter(
        segment for (segment,) in collect_rows(warehouse.read(CUSTOMERS), "segment")
    )
    assert segment_counts == {
        "enterprise": 50,
        "mid_market": 200,
        "marketplace": 1583,
        "sme": 3167,
    }
    facilities = values(
        dimensions.generate_facilities(spark, 60, seed=1),
        "facility_code",
        "facility_name",
        "region",
    )
    assert facilities[0] == ("FAC0001", "Hamburg delivery_station", "North")
    assert (
        len({row[1] for row in facilities}) == 12
        and len({row[1:] for row in facilities}) == 60
    )


def test_generated_rows_depend_on_seed_not_partitioning(spark):
    calendar = dimensions.generate_calendar(spark, "2025-01-01", "2025-01-31")

    def generate_rows(num_partitions: int, seed: int) -> list[tuple]:
        ids = spark.range(1, 500, numPartitions=num_partitions).toDF("shipment_id")
        return values(
            facts.generate_shipments(
                ids, calendar, facilities=60, customers=100, seed=seed
            )
        )

    assert (
        generate_rows(1, seed=1) == generate_rows(7, seed=1) != generate_rows(7, seed=2)
    )


def test_synthetic_scans_are_consistent_with_messy_shipments(spark, tables):
    rows_by_table = MessyData(seed=10).tables()
    scans = (
        facts.synthetic_scans(spark, tables(**rows_by_table))
        .toArrow()
        .sort_by("scan_id")
        .to_pylist()
    )
    assert len({scan["scan_id"] for scan in scans}) == len(scans)
    for shipment in rows_by_table["fact_shipment"]:
        first, *intermediate, last = (
            scan for scan in scans if scan["shipment_id"] == shipment["shipment_id"]
        )
        assert (first["scanned_at"], first["facility_key"]) == (
            shipment["shipped_at"],
            shipment["origin_facility_key"],
        )
        assert (last["scan_sequence"], last["facility_key"]) == (
            len(intermediate) + 2,
            shipment["dest_facility_key"],
        )
        assert shipment["delivered_at"] in (None, last["scanned_at"])
        assert intermediate and all(
            1 <= scan["facility_key"] <= 8 for scan in intermediate
        )
