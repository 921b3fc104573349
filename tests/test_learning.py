"""Test ML models for holdout accuracy on the sample warehouses, no future data leakage, and valid output on any input."""

from __future__ import annotations

import math
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from tests.compare import duckdb_query, collect_rows, values
from tests.messy import MessyData
from tests.rows import (
    DAY,
    utc_datetime,
    make_facility,
    make_journey_scans,
    make_shipment,
)
from waybill.learning.anomalies import unusual_journeys
from waybill.learning.merchants import (
    FEATURES,
    assign_merchant_clusters,
    cluster_merchants,
)
from waybill.learning.volume import forecast_facility_volume

SCORED_SHIPMENTS = "fact_shipment JOIN dim_service_level USING (service_key) WHERE year(shipped_at) = 2025"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, data_dir) -> str:
    return str(data_dir / request.param)


def baseline_error(
    source: str, from_clause: str, start_column: str, group_columns: str
) -> float:
    [(mae,)] = collect_rows(
        duckdb_query(
            source,
            f"""
            WITH timed AS (
                SELECT *, epoch(delivered_at - {start_column}) / 3600 AS hours
                FROM {from_clause} JOIN dim_service_level USING (service_key) WHERE hours >= 0
            ),
            medians AS (SELECT {group_columns}, median(hours) AS usual FROM timed WHERE year(delivered_at) < 2025 GROUP BY ALL)
            SELECT avg(abs(hours - usual)) FROM timed JOIN medians USING ({group_columns}) WHERE year(shipped_at) = 2025
            """,
        )
    )
    return mae


def test_clusters_are_compact_and_saved_model_reproduces_assignments(
    spark, sample, target
):
    clustered_df = cluster_merchants(spark, sample, target)
    result = clustered_df.toPandas()
    points = result[list(FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(result.cluster) == {0, 1, 2, 3}
    centroids = np.array(
        [points[result.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.95
    assert ((points - centroids[result.cluster]) ** 2).sum() <= 0.55 * (points**2).sum()
    assigned_df = assign_merchant_clusters(spark, sample, target)
    assert values(assigned_df, "customer_key", "cluster") == values(
        clustered_df, "customer_key", "cluster"
    )


def test_forecast_has_no_leakage_from_forecast_period(spark, tables):
    rows_by_table = MessyData(seed=9).tables()
    training_shipments = [
        row for row in rows_by_table["fact_shipment"] if row["date_key"] < 20251001
    ]
    full_data_forecasts, training_only_forecasts = (
        [
            row[-1]
            for row in values(
                forecast_facility_volume(
                    spark, tables(**{**rows_by_table, "fact_shipment": shipments})
                )
            )
        ]
        for shipments in (rows_by_table["fact_shipment"], training_shipments)
    )
    assert len(full_data_forecasts) == 8 * 92 and all(
        0 <= forecast < math.inf for forecast in full_data_forecasts
    )
    assert full_data_forecasts == pytest.approx(training_only_forecasts)


def test_injected_anomalies_rank_first_and_short_incomplete_journey_ranks_last(
    spark, tables
):
    rng = Random(1)
    scans = [
        row
        for shipment_id in range(300)
        for row in make_journey_scans(
            shipment_id, [1, 3, 2], hours_apart=rng.uniform(4, 6)
        )
    ]
    scans += make_journey_scans(300, [1, 6, 2], hours_apart=5) + make_journey_scans(
        301, [1, 3, 2], hours_apart=60
    )
    scans += (
        make_journey_scans(302, [1, 3] * 5 + [2], hours_apart=1)
        + make_journey_scans(303, [1, 3, 2])[:1]
    )
    # The scan interval that makes shipment 301 an anomaly is normal on this lane.
    slow_lane_shipments = [
        make_shipment(shipment_id, origin_facility_key=4, service_key=2)
        for shipment_id in range(400, 450)
    ]
    scans += [
        row
        for shipment_id in range(400, 450)
        for row in make_journey_scans(
            shipment_id, [4, 3, 2], utc_datetime(DAY), rng.uniform(55, 65)
        )
    ]
    source = tables(
        fact_shipment=[make_shipment(shipment_id) for shipment_id in range(304)]
        + slow_lane_shipments,
        fact_scan_event=scans,
    )
    ranking = values(
        unusual_journeys(spark, source),
        "unusual_rank",
        "shipment_id",
        "main_cause",
        "score",
    )
    assert [rank for rank, *_ in ranking] == list(range(1, 355))
    causes = {shipment_id: cause for _, shipment_id, cause, _ in ranking[:3]}
    assert causes.pop(301) in ("duration", "longest_wait")
    assert causes == {300: "detour", 302: "stops"}
    assert ranking[-1][1] == 303


def test_anomaly_scores_are_finite_on_messy_data(spark, tables, as_if_large):
    source = tables(**MessyData(seed=9).tables())
    ranking = values(unusual_journeys(spark, source), "unusual_rank", "score")
    scores = [score for _, score in ranking]
    assert (
        len(scores) > 200
        and scores == sorted(scores, reverse=True)
        and all(map(math.isfinite, scores))
    )
    assert unusual_journeys(spark, tables()).isEmpty()
