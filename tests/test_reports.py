"""Report and lookup tests with hand-computed results, since the reference SQL could have the same bug as the job."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tests.compare import collect_rows, values
from tests.faults import count_table_versions
from tests.rows import (
    DAY,
    utc_datetime,
    make_facility,
    make_journey_scans,
    make_tracking_request,
    make_scan,
    make_shipment,
)
from waybill.journeys.facilities import facility_peak_occupancy
from waybill.journeys.parcels import bouncing_parcels, parcel_journeys
from waybill.journeys.steps import journey_dwell
from waybill.lookups.exceptions import carrier_exceptions
from waybill.lookups.extracts import SAMPLED_SHIPMENTS, whole_parcel_sample
from waybill.lookups.facts import customer_recent_shipments, scan_history
from waybill.lookups.tracking import track_parcel, tracking_demand
from waybill.planning.timetable import planned_journeys
from waybill.reports.carriers import (
    carrier_monthly_trend,
    carrier_sla,
    daily_backlog,
    published_carrier_sla,
    sla_breach_counts,
)
from waybill.reports.facilities import facility_utilisation, peak_season_effect
from waybill.reports.lanes import carrier_choice
from waybill.reports.merchants import customer_totals, top_customers_by_region
from waybill.sources.warehouse import Warehouse

MICROS_PER_HOUR = 3_600_000_000


def test_sla_breach_is_strictly_late_and_only_breach_counts_include_delayed_parcels(
    spark, tables
):
    july = "2025-07-01"
    just_late = make_shipment(
        2, july, delivered_at=utc_datetime(july, hours=24, microseconds=1)
    )
    delayed = make_shipment(3, july, 60, status="delayed")
    source = tables(
        fact_shipment=[
            make_shipment(1, july, 24),
            just_late,
            delayed,
            make_shipment(4, july, None),
        ]
    )
    assert collect_rows(carrier_sla(spark, source)) == [
        (2025, 3, "C1", 2, 1, 50, 24, False)
    ]
    assert collect_rows(sla_breach_counts(spark, source)) == [("C1", 2)]


def test_published_sla_applies_exclusive_minimum_and_sorts_worst_first(spark, tables):
    carriers_and_hours = [(1, 10), (1, 10), (2, 10), (2, 30), (3, 30)]
    shipments = [
        make_shipment(n, hours=hours, carrier_key=key)
        for n, (key, hours) in enumerate(carriers_and_hours)
    ]
    report = published_carrier_sla(
        spark, tables(fact_shipment=shipments), min_shipments=1
    )
    assert collect_rows(report, "carrier_code", "breach_pct") == [("C2", 50), ("C1", 0)]


def test_monthly_trend_skips_empty_months(spark, tables):
    days = (
        ["2023-12-05"] + ["2024-01-05"] * 10 + ["2024-02-05"] * 15 + ["2024-04-05"] * 12
    )
    trend = carrier_monthly_trend(
        spark,
        tables(fact_shipment=[make_shipment(n, day) for n, day in enumerate(days)]),
    )
    metrics = collect_rows(trend, "prev_month", "pct_change", "rolling_3mo_avg")
    assert metrics == [(None, None, 10), (10, 50, 13), (15, -20, 12)]


def test_top_customers_includes_ties_at_cutoff(spark, tables):
    spend = enumerate([100, 90, 80, 70, 60, 60, 40], start=1)
    source = tables(
        fact_shipment=[
            make_shipment(key, customer_key=key, shipping_cost=cost)
            for key, cost in spend
        ]
    )
    ranking = collect_rows(
        top_customers_by_region(spark, source), "spend_rank", "pct_of_region"
    )
    assert ranking == [(1, 20), (2, 18), (3, 16), (4, 14), (5, 12), (5, 12)]


def test_pct_of_region_is_null_when_total_spend_is_zero(spark, tables):
    source = tables(
        fact_shipment=[
            make_shipment(1, shipping_cost=5),
            make_shipment(2, customer_key=2, shipping_cost=-5),
        ]
    )
    assert collect_rows(top_customers_by_region(spark, source), "pct_of_region") == [
        (None,),
        (None,),
    ]


def test_utilisation_percentiles_interpolate(spark, tables):
    days = [
        utc_datetime(DAY, days=day)
        for day, parcel_count in enumerate([1, 2, 3, 10])
        for _ in range(parcel_count)
    ]
    source = tables(fact_shipment=[make_shipment(n, day) for n, day in enumerate(days)])
    assert collect_rows(facility_utilisation(spark, source)) == [
        ("North", "Site 1", 4, 40, 25, Decimal("89.5"), 16, 0)
    ]


def test_peak_only_region_sorts_first_with_null_multiplier(spark, tables):
    north = [
        make_shipment(1),
        make_shipment(2, "2025-11-03"),
        make_shipment(3, "2025-11-03", status="delayed"),
    ]
    source = tables(
        fact_shipment=[*north, make_shipment(4, "2025-11-03", origin_facility_key=4)]
    )
    assert collect_rows(peak_season_effect(spark, source)) == [
        ("South", 1, None, None, 0, None),
        ("North", 2, 1, 2, 50, 0),
    ]


def test_unknown_customer_has_zero_shipments_and_null_spend(spark, tables):
    assert collect_rows(
        customer_totals(
            spark, tables(fact_shipment=[make_shipment(1)]), customer_key=404
        )
    ) == [(0, None)]


def test_midnight_delivery_counts_in_previous_day_backlog(spark, tables):
    backlog = daily_backlog(
        spark, tables(fact_shipment=[make_shipment(1, DAY, hours=48)])
    ).filter("open_parcels > 0")
    assert values(backlog, "full_date", "overdue_parcels") == [
        (date(2025, 3, 10), 0),
        (date(2025, 3, 11), 1),
    ]


def test_journey_dwell_filters_time_range_before_finding_next_scan(spark, tables):
    source = tables(
        fact_scan_event=make_journey_scans(
            1, [1, 2, 3, 4], "2025-06-30", hours_apart=12
        )
    )
    june_dwell = journey_dwell(spark, source, start="2025-06-01", end="2025-07-01")
    assert values(june_dwell, "scan_sequence", "dwell_micros") == [
        (1, 12 * MICROS_PER_HOUR),
        (2, None),
    ]


def test_planned_journey_spans_two_days_for_undelivered_parcel(spark, tables):
    plan = planned_journeys(
        spark, tables(fact_shipment=[make_shipment(1, hours=None, zone_count=3)])
    )
    scan_types = ["accepted", "departed", "arrived", "out_for_delivery", "exception"]
    assert values(plan, "planned_at", "scan_type") == [
        (utc_datetime(DAY, hours=12 * n), scan_type)
        for n, scan_type in enumerate(scan_types)
    ]


def test_builds_route_and_detects_loops(spark, tables):
    source = tables(
        fact_scan_event=make_journey_scans(1, [2, 2, 1, 2, 1, 98, 99, 2, 1])
    )
    assert collect_rows(parcel_journeys(spark, source), "route", "facilities") == [
        ("F2>F1>F2>F1>?>?>F2>F1", 4)
    ]
    assert collect_rows(bouncing_parcels(spark, source)) == [
        (1, 8, 4, 2, 3, 7 * MICROS_PER_HOUR)
    ]


def test_peak_occupancy_treats_adjacent_intervals_as_non_overlapping(spark, tables):
    intervals = [(1, 0, 3), (2, 3, 5), (3, 4, 30), (4, 20, 1)]
    scans = [
        row
        for shipment_id, start, hours in intervals
        for row in make_journey_scans(
            shipment_id, [1, 2], utc_datetime(DAY, hours=start), hours
        )
    ]
    peaks = facility_peak_occupancy(
        spark,
        tables(
            fact_scan_event=scans, dim_facility=[make_facility(1), make_facility(2)]
        ),
    )
    assert values(peaks) == [
        ("F1", 4, 2, utc_datetime(DAY, hours=4)),
        ("F2", 0, 0, None),
    ]


def test_scan_history_reuses_stored_table_across_lookups(spark, tables, target):
    scans = [
        make_scan(9, 5, 2, "2025-01-31", "departed"),
        make_scan(3, 5, 7, "2024-12-01"),
        make_scan(1, 6, 1),
    ]
    source = tables(fact_scan_event=scans)
    history = scan_history(spark, source, target, shipment_id=5)
    assert collect_rows(history, "position", "scan_type") == [
        (1, "departed"),
        (2, "arrived"),
    ]
    assert scan_history(spark, source, target, shipment_id=404).isEmpty()
    assert count_table_versions(target) == {"fact_scan_event": 1}


def test_recent_shipments_filters_by_customer_and_period(spark, tables):
    shipments = [make_shipment(n, utc_datetime(DAY, days=n // 2)) for n in range(8)] + [
        make_shipment(9, customer_key=2)
    ]
    source = tables(fact_shipment=shipments)
    recent = customer_recent_shipments(
        spark, source, limit=3, customer_key=1, end="2025-03-13"
    )
    assert values(recent, "position", "shipment_id") == [(1, 4), (2, 5), (3, 2)]


def test_carrier_exceptions_filters_by_carrier_and_refreshes_when_fact_changes(
    spark, tables, target
):
    exceptions = [
        make_shipment(1, status="lost"),
        make_shipment(2, status="lost", carrier_key=2),
        make_shipment(3, "2025-04-01", None),
    ]
    source = tables(fact_shipment=[*exceptions, make_shipment(4)])
    assert carrier_exceptions(spark, source, target).count() == 3
    assert values(
        carrier_exceptions(spark, source, target, carrier_key=1, end="2025-04-01"),
        "shipment_id",
    ) == [(1,)]
    assert count_table_versions(target) == {"shipment_exceptions": 1}
    assert (
        carrier_exceptions(spark, tables(fact_shipment=exceptions[:1]), target).count()
        == 1
    )


def test_track_parcel_normalizes_tracking_number_and_returns_first_match(spark, tables):
    source = tables(
        fact_shipment=[
            make_shipment(8, tracking_number="T3"),
            make_shipment(3),
            make_shipment(4),
        ]
    )
    assert collect_rows(
        track_parcel(spark, source, typed_number=" t3"), "matches", "shipment_id"
    ) == [(2, 3)]
    assert track_parcel(spark, source, typed_number="T").isEmpty()


def test_sample_stores_shipments_with_all_their_scans(spark, tables, target):
    scans = make_journey_scans(3, [1, 2]) + make_journey_scans(4, [1, 2])
    source = tables(
        fact_shipment=[make_shipment(n) for n in range(1, 7)], fact_scan_event=scans
    )
    assert values(
        whole_parcel_sample(spark, source, target, divisor=3), "tracking_number"
    ) == [("T3",), ("T3",)]
    assert values(Warehouse(spark, target).read(SAMPLED_SHIPMENTS), "shipment_id") == [
        (3,),
        (6,),
    ]


def test_carrier_choice_ranks_large_reliable_sample_above_small_perfect_sample(
    spark, tables
):
    large_sample = [make_shipment(i) for i in range(97)] + [
        make_shipment(97, hours=25),
        make_shipment(98, status="lost"),
    ]
    small_sample = [make_shipment(i, carrier_key=2) for i in range(100, 103)] + [
        make_shipment(103, hours=None, carrier_key=2)
    ]
    ranking = carrier_choice(spark, tables(fact_shipment=large_sample + small_sample))
    assert values(ranking, "choice", "carrier_code", "parcels", "on_time") == [
        (1, "C1", 99, 97),
        (2, "C2", 3, 3),
    ]


def test_tracking_demand_counts_requests_once_for_duplicate_shipments(spark, tables):
    source = tables(
        fact_shipment=[
            make_shipment(1, hours=30),
            make_shipment(2, hours=30, tracking_number="T1"),
            make_shipment(3),
        ],
        tracking_requests=[
            make_tracking_request(1, "T1"),
            make_tracking_request(1, "T1"),
            make_tracking_request(2, " t1"),
            make_tracking_request(3, None),
        ],
    )
    assert values(tracking_demand(spark, source)) == [
        ("C1", "late", 2, 1, 2, 1.0),
        ("C1", "on_time", 1, 0, 0, 0.0),
    ]
