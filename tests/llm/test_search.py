"""Tests for exact top-k search against a brute-force reference that uses Python integer arithmetic."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from waybill.llm.corpus import read_table
from waybill.llm.queries import nearest_embeddings
from waybill.llm.search.branch_and_bound import VerticalBlock
from waybill.llm.search.top_k import top_k_inner_products
from waybill.session import create_small_dataframe


def make_vectors(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<double>"),
        "score",
    ).repartition(3)


def brute_force(queries, rows) -> list[tuple]:
    def quantized_dot(left, right) -> int:
        return sum(
            math.floor(1024 * a) * math.floor(1024 * b) for a, b in zip(left, right)
        )

    results = []
    for query_id, query in queries:
        ranked = sorted(
            (-quantized_dot(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:10]
        results += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(ranked, 1)
        ]
    return sorted(results)


def test_multi_block_search_handles_ties_and_edge_case_vectors(spark):
    rng = Random(1)
    rows = [
        (vec_id, [rng.gauss(0, 1 + vec_id % 3) for _ in range(13)])
        for vec_id in range(300)
    ]
    rows += [(vec_id, [2.5] * 13) for vec_id in range(300, 450)]
    edge_cases = [
        (450, []),
        (451, [0.0] * 13),
        (452, [-7.0, 9.0]),
        (453, [1e6, -1e6] + [0.5] * 30),
        (0, [1.0] * 13),
    ]
    invalid_rows = [
        (500, None),
        (501, [None, 1.0]),
        (502, [math.nan]),
        (503, [math.inf]),
        (None, [9.0]),
    ]
    queries = rows[::25] + edge_cases
    rows = rows + edge_cases + [rows[300], (454, [0.0, 0.0, 1e12])]
    result = top_k_inner_products(
        make_vectors(spark, queries + queries[:2] + invalid_rows),
        make_vectors(spark, rows + invalid_rows),
        block_values=250,
    )
    assert sorted(map(tuple, result.collect())) == brute_force(queries, rows)


def test_handles_fewer_than_k_vectors_overflow_and_empty_input(spark):
    rows = [(1, [1.0]), (2, [-0.0001])]
    result = top_k_inner_products(
        make_vectors(spark, rows[:1]), make_vectors(spark, rows), exclude_own=False
    )
    assert sorted(result.collect()) == [(1, 1, 1, 1024**2), (1, 2, 2, -1024)]
    clamped_result = top_k_inner_products(
        make_vectors(spark, rows), make_vectors(spark, [(3, [1e300])])
    )
    assert sorted(clamped_result.collect()) == [
        (1, 1, 3, 2**63 - 1),
        (2, 1, 3, -(2**63)),
    ]
    assert (
        top_k_inner_products(
            make_vectors(spark, rows), make_vectors(spark, [])
        ).collect()
        == []
    )
    assert (
        top_k_inner_products(
            make_vectors(spark, []), make_vectors(spark, rows)
        ).collect()
        == []
    )


@pytest.mark.parametrize("bits", [50, 54, 62])
def test_distinguishes_large_scores_that_differ_by_one(spark, bits):
    large_value = 2.0 ** (bits // 2) / 1024
    rows = [(vec_id, [large_value, vec_id / 1024]) for vec_id in range(1, 30)]
    result = top_k_inner_products(
        make_vectors(spark, rows[:1]), make_vectors(spark, rows)
    )
    assert sorted(map(tuple, result.collect())) == brute_force(rows[:1], rows)


@pytest.mark.parametrize("spread", [1, 1000, 10**8])
def test_pruning_preserves_top_k_results_and_ties(spread):
    rng = np.random.default_rng(spread)
    matrix = rng.integers(-spread, spread + 1, (2000, 9))
    ids = rng.permutation(2000)
    block = VerticalBlock(ids, matrix)
    for query in matrix[:30]:
        top_indices = np.lexsort((ids, -(matrix @ query)))[:10]
        assert np.array_equal(
            block.top_k(query, 10, None),
            (ids[top_indices], matrix[top_indices] @ query),
        )


def test_report_matches_reference_on_sample_data(spark, data_dir):
    source = str(data_dir / "sf0.01")
    rows = (
        read_table(spark, source, "embeddings").select("vec_id", "embedding").collect()
    )
    expected = brute_force([row for row in rows if row.vec_id % 100 == 0], rows)
    assert sorted(map(tuple, nearest_embeddings(spark, source).collect())) == expected
