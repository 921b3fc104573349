"""Compare graph jobs with reference implementations of standard algorithms run on the raw scans."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import groupby, pairwise, product
from statistics import fmean

import numpy as np
import pytest

from tests.compare import assert_same_rows, duckdb_query, collect_rows, values
from tests.messy import MessyData
from tests.rows import make_facility, make_journey_scans, make_shipment, write_tables
from waybill.network.moves import facility_rank, fastest_routes, network_components
from waybill.network.odds import delivery_odds_by_state
from waybill.operators.flows import solve_flow
from waybill.session import create_small_dataframe


def _make_chain_network() -> dict[str, list[dict]]:
    """Build a 14-facility chain with a slow end-to-end edge, a two-facility component and an isolated facility."""
    scans = (
        make_journey_scans(0, list(range(14, 0, -1)))
        + make_journey_scans(1, [14, 1], hours_apart=50)
        + make_journey_scans(2, [15, 16, 15])
    )
    return {
        "dim_facility": [make_facility(key) for key in range(1, 18)],
        "fact_shipment": [
            make_shipment(shipment_id, carrier_key=1 + shipment_id % 2)
            for shipment_id in range(3)
        ],
        "fact_scan_event": scans,
    }


@pytest.fixture(scope="module", params=["sample", "messy", "chain", "empty"])
def source(request, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_dir / "sf0.01")
    rows_by_table = {
        "messy": MessyData(seed=7).tables(),
        "chain": _make_chain_network(),
        "empty": {},
    }[request.param]
    return write_tables(tmp_path_factory.mktemp(request.param), **rows_by_table)


def read_journeys(source: str) -> list[list[dict]]:
    scans = duckdb_query(
        source,
        """
        SELECT s.*, facility_code, carrier_code FROM fact_scan_event s
        LEFT JOIN dim_facility USING (facility_key)
        LEFT JOIN fact_shipment USING (shipment_id)
        LEFT JOIN dim_carrier USING (carrier_key)
        ORDER BY shipment_id, scan_sequence, scan_id
        """,
    )
    return [
        list(journey)
        for _, journey in groupby(scans.to_pylist(), key=lambda row: row["shipment_id"])
    ]


def read_moves(source: str) -> list[tuple[str, str, float, str | None]]:
    """Return (origin code, destination code, hours, carrier code) for each move between facilities."""
    moves = []
    for journey in read_journeys(source):
        for scan, next_scan in pairwise(journey):
            origin = scan["facility_code"]
            dest = next_scan["facility_code"]
            if origin and dest and origin != dest:
                hours = (
                    next_scan["scanned_at"] - scan["scanned_at"]
                ).total_seconds() / 3600
                moves.append((origin, dest, hours, scan["carrier_code"]))
    return moves


def read_facility_codes(source: str) -> list[str]:
    return duckdb_query(source, "SELECT facility_code FROM dim_facility")[
        "facility_code"
    ].to_pylist()


def test_facility_rank_matches_power_iteration(spark, source):
    codes = read_facility_codes(source)
    move_counts = np.zeros((len(codes), len(codes)), dtype=int)
    for origin, dest, *_ in read_moves(source):
        move_counts[codes.index(origin), codes.index(dest)] += 1
    uniform = np.full(len(codes), 1 / len(codes))
    transition_matrix = np.array(
        [row / row.sum() if row.any() else uniform for row in move_counts]
    )
    scores = uniform
    for _ in range(300):
        scores = 0.15 * uniform + 0.85 * scores @ transition_matrix
    expected = zip(
        codes,
        move_counts.sum(axis=0).tolist(),
        move_counts.sum(axis=1).tolist(),
        scores.tolist(),
    )
    assert_same_rows(collect_rows(facility_rank(spark, source)), expected)


def test_fastest_routes_match_floyd_warshall(spark, source):
    durations = defaultdict(list)
    for origin, dest, hours, _ in read_moves(source):
        if hours > 0:
            durations[origin, dest].append(hours)
    direct_hours = {leg: fmean(hours) for leg, hours in durations.items()}
    min_hours = defaultdict(lambda: math.inf, direct_hours)
    min_legs = defaultdict(lambda: math.inf, dict.fromkeys(direct_hours, 1))
    for via, origin, dest in product(read_facility_codes(source), repeat=3):
        for distances in (min_hours, min_legs):
            distances[origin, dest] = min(
                distances[origin, dest], distances[origin, via] + distances[via, dest]
            )
    reachable = [
        pair
        for pair, hours in min_hours.items()
        if hours < math.inf and pair[0] != pair[1]
    ]
    expected = [
        (*pair, min_hours[pair], min_legs[pair], direct_hours.get(pair))
        for pair in reachable
    ]
    assert_same_rows(collect_rows(fastest_routes(spark, source)), expected)


def test_connected_components_match_disjoint_set_union(spark, source):
    components = {}
    for origin, dest, _, carrier in read_moves(source):
        if carrier:
            merged = components.get((carrier, origin), {origin}) | components.get(
                (carrier, dest), {dest}
            )
            components.update({(carrier, code): merged for code in merged})
    expected = [
        (*node, min(component), len(component))
        for node, component in components.items()
    ]
    assert_same_rows(collect_rows(network_components(spark, source)), expected)


def test_delivery_probabilities_match_value_iteration(spark, source):
    transitions = defaultdict(Counter)
    for journey in read_journeys(source):
        states = [(scan["facility_key"], scan["scan_type"]) for scan in journey]
        end = next(
            (
                index
                for index, (_, scan_type) in enumerate(states)
                if scan_type == "delivered"
            ),
            len(states),
        )
        for state, next_state in pairwise([*states[: end + 1], None]):
            transitions[state][next_state] += 1

    def expected_next_value(state_values: dict, state: tuple) -> float:
        counts = transitions[state]
        return (
            sum(
                count * state_values.get(next_state, 0)
                for next_state, count in counts.items()
            )
            / counts.total()
        )

    probabilities, expected_scans = {}, {}
    for _ in range(1000):
        probabilities = {
            state: float(state[1] == "delivered")
            + expected_next_value(probabilities, state)
            for state in transitions
        }
        expected_scans = {
            state: 1 + expected_next_value(expected_scans, state)
            for state in transitions
        }
    expected = [
        (*state, counts.total(), probabilities[state], expected_scans[state])
        for state, counts in transitions.items()
    ]
    assert_same_rows(collect_rows(delivery_odds_by_state(spark, source)), expected)


def test_solve_flow_matches_direct_solver_with_nearly_absorbing_cycle(spark):
    cycle_edges = [(node, (node + 1) % 7, 1 - 1e-6) for node in range(7)]
    edges = [
        *cycle_edges,
        (7, 8, 0.2),
        (8, 7, 0.1),
        (8, 0, 0.9),
        (9, 9, 0.1),
        (3, 9, 1e-6),
    ]
    inflows = np.array([[1.0, node % 3] for node in range(11)])
    coefficients = np.identity(11)
    for source, target, weight in edges:
        coefficients[target, source] -= weight
    result_df = solve_flow(
        create_small_dataframe(
            spark,
            [(node, *row) for node, row in enumerate(inflows)],
            "node int, x double, y double",
        ),
        create_small_dataframe(spark, edges, "source int, target int, weight double"),
    )
    assert np.array(values(result_df))[:, 1:] == pytest.approx(
        np.linalg.solve(coefficients, inflows), rel=1e-7, abs=1e-7
    )
