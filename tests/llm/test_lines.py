"""Tests for line deduplication against a sequential reference implementation."""

from __future__ import annotations

from collections import Counter
from random import Random

from tests.llm.corpora import (
    Rows,
    assert_conflicting_columns_preserved,
    make_documents,
    edge_case_rows,
    with_conflicting_columns,
)
from waybill.llm.corpus import read_table
from waybill.llm.dedup.lines import remove_repeated_lines
from waybill.llm.queries import line_dedup


def brute_force(rows: Rows) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = (text or "").split("\n")
        trimmed = [line.strip(" \t\r\x0b\x0c") for line in lines]
        nonblank_indices, removed_indices = [
            i for i, line in enumerate(trimmed) if line
        ], set()
        for window_indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            window = tuple(trimmed[i] for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            len(nonblank_indices),
            len(removed_indices.intersection(nonblank_indices)),
            deduped_text,
        )
    return Counter(results[row] for row in rows)


def test_random_lines_and_edge_cases_match_brute_force(spark):
    rng = Random(2)
    lines = ["", " ", "a", " a\r", *"bcdefghijk"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(14))))
        for doc_id in range(300)
    ]
    rows += [
        *edge_case_rows(),
        (None, "a\nb\nc\nd\ne"),
        (500, "\n".join(f"line {n % 30_000}" for n in range(40_000))),
    ]
    result = remove_repeated_lines(
        with_conflicting_columns(make_documents(spark, rows), "n_lines")
    ).collect()
    assert Counter(
        (row.doc_id, row.n_lines, row.n_removed, row.text) for row in result
    ) == brute_force(rows)
    assert_conflicting_columns_preserved(result)


def test_merges_overlapping_windows_and_ignores_two_line_repeats(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\nd\ny"), (3, "a\nb\nz\nc\nd")]
    result = (
        remove_repeated_lines(make_documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.text for row in result] == ["a\nb\nc\nd", "x\ny", "a\nb\nz\nc\nd"]


def test_documents_are_keyed_by_id_and_text(spark):
    rows = [(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "d\ne\nf\ng"), (2, "d\ne\nf\nh")]
    result = remove_repeated_lines(make_documents(spark, rows)).collect()
    assert sorted((row.doc_id, row.n_removed) for row in result) == [
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    rows = list(
        map(
            tuple,
            read_table(spark, sf_dir, "documents").select("doc_id", "text").collect(),
        )
    )
    assert Counter(map(tuple, line_dedup(spark, sf_dir).collect())) == brute_force(rows)
