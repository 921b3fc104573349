"""Query plan tests for properties that affect performance at scale but do not show up in results on small data."""

from __future__ import annotations

import re

import pytest

from tests.compare import assert_matches_sql, get_physical_plan, get_sql_path, values
from tests.faults import counting_work
from tests.messy import MessyData
from tests.rows import make_scan, make_shipment, write_tables
from waybill.jobs import JOBS
from waybill.journeys.steps import JOURNEY_STEPS, store_journey_steps
from waybill.operators.joins import join_lookup
from waybill.operators.sizing import SMALL_INPUT_SETTING, estimate_input_bytes
from waybill.quality.audit import run_checks
from waybill.sources.tables import FACILITIES, SCANS, SHIPMENTS
from waybill.sources.warehouse import Warehouse

# Number of shuffles each job requires.
EXPECTED_SHUFFLES = {
    "check_violations": 0,
    "reference_violations": 0,
    "weighted_carrier_split": 0,
    "regional_revenue_from_fact": 1,
    "carrier_sla": 1,
    "journey_dwell": 1,
    "parcel_journeys": 1,
    "bouncing_parcels": 1,
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **MessyData(seed=1).tables())


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_job_has_expected_shuffle_count(spark, source, name):
    assert (
        len(re.findall(r"\bExchange ", get_physical_plan(JOBS[name](spark, source))))
        == EXPECTED_SHUFFLES[name]
    )


@pytest.mark.parametrize(
    ("name", "pushed_filter", "columns_read"),
    [
        (
            "customer_totals",
            "EqualTo(customer_key,17)",
            ["customer_key", "shipping_cost"],
        ),
        (
            "sla_breach_counts",
            "LessThan(shipped_at,",
            ["shipped_at", "delivered_at", "carrier_key", "service_key"],
        ),
        (
            "regional_revenue_from_rollup",
            "GreaterThanOrEqual(date_key,20250101)",
            ["date_key", "origin_facility_key", "shipping_cost"],
        ),
        (
            "regional_revenue_from_fact",
            "LessThanOrEqual(date_key,20251231)",
            ["date_key", "origin_facility_key", "shipping_cost"],
        ),
    ],
)
def test_filters_are_pushed_down_and_columns_are_pruned(
    spark, source, name, pushed_filter, columns_read
):
    operators = get_physical_plan(JOBS[name](spark, source), "formatted").split("\n\n")
    [file_scan] = [
        operator for operator in operators if f"{SHIPMENTS.name}.parquet" in operator
    ]
    assert pushed_filter in file_scan
    assert re.findall(r"(\w+):", file_scan.partition("ReadSchema:")[2]) == columns_read


@pytest.mark.parametrize(
    "name", ["customer_recent_shipments", "top_customers_by_region"]
)
def test_top_n_applies_partial_limit_before_shuffle(spark, source, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(JOBS[name](spark, source))
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, source, configure):
    scans, shipments, facilities = map(
        Warehouse(spark, source).read, (SCANS, SHIPMENTS, FACILITIES)
    )
    configure(
        {
            SMALL_INPUT_SETTING: estimate_input_bytes(facilities),
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(scans, facilities, "facility_key")
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookup(scans, shipments, "shipment_id")
    )


def test_foreign_key_checks_read_each_fact_once_with_large_dimensions(
    spark, source, as_if_large
):
    plan = get_physical_plan(JOBS["reference_violations"](spark, source), "formatted")
    assert [plan.count(f"{fact.name}.parquet") for fact in (SHIPMENTS, SCANS)] == [1, 1]


@pytest.mark.parametrize(
    "name",
    ["scan_transitions", "facility_peak_occupancy", "facility_dwell_percentiles"],
)
def test_materialized_steps_are_used_until_scans_change(spark, tables, name):
    source_dir = tables(**MessyData(seed=1).tables())
    job = JOBS[name]
    store_journey_steps(spark, source_dir)
    assert SCANS.name not in get_physical_plan(job(spark, source_dir), "formatted")
    assert_matches_sql(job(spark, source_dir), source_dir, get_sql_path(job))

    warehouse = Warehouse(spark, source_dir)
    warehouse.stored(SCANS).replace(warehouse.read(SCANS).filter("scan_sequence > 1"))
    assert JOURNEY_STEPS.name not in get_physical_plan(
        job(spark, source_dir), "formatted"
    )


def test_recent_shipments_uses_two_stage_top_n_for_large_limits(
    spark, source, configure
):
    expected = values(JOBS["customer_recent_shipments"](spark, source, limit=5))
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": 4})
    recent = JOBS["customer_recent_shipments"](spark, source, limit=5)
    assert re.search(
        r"hashpartitioning\(customer_key#\w+, _part", get_physical_plan(recent)
    )
    assert values(recent) == expected


def test_deduplication_finds_affected_partitions_without_third_pass(
    spark, tables, target
):
    unique_scans = [make_scan(i, i, 1) for i in range(2, 3002)]
    duplicate_scans = [make_scan(i, 1, 1, "2023-02-01") for i in (0, 1, 9000)]
    source = tables(
        fact_shipment=[make_shipment(1), make_shipment(2)],
        fact_scan_event=unique_scans + duplicate_scans,
    )
    Warehouse.for_job(spark, source, target).adopt(SHIPMENTS, SCANS)
    with counting_work(spark) as repair_metrics:
        assert values(
            JOBS["remove_double_loads"](spark, source, target), "scans_removed"
        ) == [(2,)]
    assert repair_metrics.rows_read < 2.5 * len(unique_scans)
    assert Warehouse(spark, target).read(SCANS).count() == len(unique_scans) + 1


def test_build_audit_and_lookup_limit_passes_over_large_facts(
    spark, data_dir, target, configure
):
    sample = Warehouse(spark, str(data_dir / "sf0.01"))
    small_input_threshold = estimate_input_bytes(sample.read(SHIPMENTS)) - 1
    configure(
        {
            SMALL_INPUT_SETTING: small_input_threshold,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    with counting_work(spark) as build_metrics:
        JOBS["build_warehouse"](spark, sample.folder.path, target).collect()
    assert build_metrics.rows_read < 4 * (
        sample.read(SHIPMENTS).count() + sample.read(SCANS).count()
    )

    with counting_work(spark) as planning_metrics:
        JOBS["scan_history"](spark, target), JOBS["journey_dwell"](spark, target)
    assert planning_metrics.rows_read == 0
    operators = get_physical_plan(
        run_checks(Warehouse(spark, target)), "formatted"
    ).split("\n\n")
    assert sum(f"/{SHIPMENTS.name}/" in operator for operator in operators) == 3
