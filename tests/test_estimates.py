"""Check that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

import math

import pytest

from tests.compare import duckdb_query, values
from tests.messy import MessyData
from tests.rows import write_tables
from waybill.journeys.facilities import approx_parcels_handled
from waybill.reports.carriers import approx_transit_percentiles
from waybill.reports.lanes import approx_heavy_flows


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def source(request, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_dir / "sf0.1")
    rows_by_table = MessyData(seed=8).tables() if request.param == "messy" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **rows_by_table)


def test_parcel_counts_are_within_five_percent(spark, source):
    exact = duckdb_query(
        source,
        """
        SELECT if(region IS NULL, 'facility', 'region'), coalesce(facility_code, region), coalesce(month, year, 'all'),
            count(*), count(DISTINCT shipment_id)
        FROM (SELECT *, strftime(scanned_at, '%Y-%m') AS month, strftime(scanned_at, '%Y') AS year FROM fact_scan_event)
        JOIN dim_facility USING (facility_key)
        GROUP BY GROUPING SETS (facility_code, region), GROUPING SETS (month, year, ())
        """,
    )
    for approx_row, exact_row in zip(
        values(approx_parcels_handled(spark, source)), values(exact), strict=True
    ):
        assert approx_row[:4] == exact_row[:4]
        assert abs(approx_row[4] - exact_row[4]) <= max(2, 0.05 * exact_row[4])


def test_transit_percentiles_are_within_rank_error_bound(spark, source):
    exact = duckdb_query(
        source,
        """
        SELECT carrier_code, service_code, list_sort(list((epoch_us(delivered_at) - epoch_us(shipped_at)) / 3.6e9))
        FROM fact_shipment JOIN dim_carrier USING (carrier_key) JOIN dim_service_level USING (service_key)
        WHERE delivered_at >= shipped_at
        GROUP BY ALL
        """,
    )
    approx_df = approx_transit_percentiles(spark, source)
    for approx_row, (*group_keys, hours) in zip(
        values(approx_df), values(exact), strict=True
    ):
        count = len(hours)
        assert approx_row[:3] == (*group_keys, count)
        for quantile, estimate in zip((0.5, 0.95, 0.99), approx_row[3:]):
            min_rank = math.floor((quantile - 0.002) * count)
            max_rank = math.ceil((quantile + 0.002) * count) + 1
            assert (
                hours[max(min_rank, 1) - 1]
                <= estimate
                <= hours[min(max_rank, count) - 1]
            )


def test_finds_all_heavy_flows_with_exact_counts(spark, source):
    exact = duckdb_query(
        source,
        """
        SELECT customer_key, origin_facility_key, dest_facility_key, count(*) FROM fact_shipment
        GROUP BY ALL HAVING 1000 * count(*) >= (SELECT count(*) FROM fact_shipment)
        """,
    )
    assert values(approx_heavy_flows(spark, source)) == values(exact)
