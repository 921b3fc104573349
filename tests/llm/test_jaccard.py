"""Tests for the Jaccard similarity join and its helpers against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    Rows,
    assert_conflicting_columns_preserved,
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)
from waybill.llm.corpus import read_table
from waybill.llm.queries import near_duplicate_components
from waybill.llm.similarity.components import component_roots
from waybill.llm.similarity.jaccard import JaccardJoin, drop_near_duplicates
from waybill.llm.similarity.meetings import build_prefix_buckets, with_cells
from waybill.llm.similarity.skipping import BlockIndex, TokenSets, find_links
from waybill.session import create_small_dataframe


def shingles(text: str | None, width: int) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, 1))
        if words
    )


def find_similar_pairs(
    sets: list[frozenset], threshold: Fraction
) -> dict[tuple[int, int], float]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    scores = (
        (a, b, Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap))
        for a, b, overlap in overlaps
        if overlap
    )
    return {(a, b): float(score) for a, b, score in scores if score >= threshold}


def connected_components(num_nodes: int, edges) -> list[set[int]]:
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    return components


def brute_force(
    rows: Rows, width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> Counter:
    sets = [shingles(text, width) for _, text in rows]
    return Counter(
        (
            doc_id,
            len(shingle_set),
            min((rows[n][0] for n in group if rows[n][0] is not None), default=None),
            len(group),
        )
        for (doc_id, _), shingle_set, group in zip(
            rows,
            sets,
            connected_components(len(rows), find_similar_pairs(sets, threshold)),
        )
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def test_clusters_chains_and_edge_cases_match_brute_force_with_small_tasks(spark):
    rng = Random(3)
    base = random_text(rng, 120)
    chain = [random_text(rng, 80)]
    boundary_text = random_text(rng, 14)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        *(apply_random_edits(rng, base, rng.randrange(5)) for _ in range(120)),
        *chain,
        base.upper(),
    ]
    texts += [
        "A b",
        "a\nB",
        "É",
        "é",
        boundary_text,
        boundary_text.rsplit(" ", 2)[0],
        boundary_text.split(" ", 3)[3],
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows(), (None, base), (9007, chain[0])]
    components = JaccardJoin(
        with_conflicting_columns(make_documents(spark, rows)), task_tokens=1500
    ).components()
    assert Counter(row[:4] for row in components.collect()) == brute_force(rows)


def test_edges_and_components_match_brute_force_on_dense_random_sets(spark):
    rng = Random(4)
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 9), vocabulary=22))
        for doc_id in range(250)
    ]
    join = JaccardJoin(
        make_documents(spark, rows), width=1, threshold=0.6, task_tokens=600
    )
    assert Counter(row[:4] for row in join.components().collect()) == brute_force(
        rows, 1, Fraction(3, 5)
    )

    sets = [shingles(text, 1) for _, text in rows]
    duplicates = {
        doc_id: sets.index(tokens)
        for doc_id, tokens in enumerate(sets)
        if sets.index(tokens) < doc_id
    }
    edges = [
        (*pair, score)
        for pair, score in find_similar_pairs(sets, Fraction(3, 5)).items()
        if not duplicates.keys() & pair
    ]
    assert dict(join.copies().collect()) == duplicates
    assert sorted(map(tuple, join.links().collect())) == edges


def test_keeps_one_row_per_duplicate_group(spark):
    rng = Random(5)
    text, duplicate_text, unique_text = (random_text(rng, 100) for _ in range(3))
    expected = [
        (2, text + " more"),
        (4, duplicate_text),
        (6, unique_text),
        (7, None),
        (8, ""),
        (8, ""),
    ]
    rows = [
        *expected,
        (3, text),
        (None, text),
        (4, duplicate_text),
        (5, duplicate_text),
    ]
    result = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    assert Counter(row[:2] for row in result) == Counter(expected)
    assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, data_dir):
    sf_dir = str(data_dir / "sf0.001")
    rows = read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    assert Counter(
        map(tuple, near_duplicate_components(spark, sf_dir).collect())
    ) == brute_force(rows)


def test_cells_in_same_component_produce_no_prefix_buckets(spark):
    tokens = F.sequence(F.lit(1).cast("long"), F.lit(50).cast("long"))
    sets_df = (
        spark.range(400)
        .toDF("node")
        .withColumns({"label": F.lit(0), "size": F.lit(52), "tokens": tokens})
    )
    cells_df = with_cells(sets_df, 2000)
    assert cells_df.select("cell").distinct().count() > 20
    assert build_prefix_buckets(sets_df, cells_df, Fraction(4, 5), 2000).count() == 0


def test_components_of_path_and_star_graphs_with_small_tasks(spark):
    nodes = Random(6).sample(range(120), 120)
    edges = [*zip(nodes[:60], nodes[1:60]), *((nodes[60], leaf) for leaf in nodes[61:])]
    roots = component_roots(
        create_small_dataframe(spark, edges, "node long, other long"), links_per_task=25
    ).collect()
    assert sorted(roots) == [
        (n, min(group))
        for n, group in enumerate(connected_components(120, edges))
        if n > min(group)
    ]


def make_local_sets(sets: list[frozenset], threshold: Fraction) -> TokenSets:
    sizes = np.array(list(map(len, sets)))
    return TokenSets(np.concatenate(list(map(sorted, sets))), sizes, sizes, threshold)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.frozensets(st.integers(0, 11), min_size=1), st.booleans()),
        min_size=1,
        max_size=25,
    ),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_find_links_returns_each_host_edge_exactly_once(members, threshold):
    sets, host_mask = map(list, zip(*members))
    matches = find_links(
        make_local_sets(sets, threshold),
        np.array(host_mask),
        np.arange(len(sets)),
        spanning=False,
    )
    edges = [
        (tuple(sorted((a, b))), score)
        for a, neighbours, scores in matches
        for b, score in zip(neighbours, scores)
    ]
    assert sorted(edges) == [
        edge
        for edge in find_similar_pairs(sets, threshold).items()
        if any(host_mask[n] for n in edge[0])
    ]


def test_positional_filter_prunes_candidates():
    sets = [
        frozenset(range(10, 20)),
        frozenset({1, *range(10, 19)}),
        frozenset({2, 3, *range(10, 18)}),
    ]
    assert BlockIndex(
        make_local_sets(sets, Fraction(4, 5)), np.ones(3, bool)
    ).candidates(0).tolist() == [0, 1]
