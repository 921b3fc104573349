"""Tests for substring deduplication against a brute-force count of every sliding window."""

from __future__ import annotations

import hashlib
from collections import Counter
from random import Random

import pytest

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
from waybill.llm.dedup.substrings import remove_repeated_passages
from waybill.llm.queries import substring_dedup


def brute_force(
    rows: Rows, window: int
) -> list[tuple[int | None, int, tuple[str, ...]]]:
    tokenized_docs = [tuple(split_words(text)) for _, text in rows]
    counts = Counter(
        words[start : start + window]
        for words in tokenized_docs
        for start in range(len(words) - window + 1)
    )
    results = []
    for (doc_id, _), words in zip(rows, tokenized_docs):
        duplicate_starts = [
            start
            for start in range(len(words) - window + 1)
            if counts[words[start : start + window]] > 1
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        results.append(
            (
                doc_id,
                len(removed_indices),
                tuple(
                    word
                    for index, word in enumerate(words)
                    if index not in removed_indices
                ),
            )
        )
    return results


def assert_matches_brute_force(result: list, rows: Rows, window: int) -> None:
    actual = Counter(
        (row.doc_id, row.n_removed, tuple(split_words(row.text))) for row in result
    )
    assert actual == Counter(brute_force(rows, window))
    assert all(
        row.n_removed == sum(span.end - span.start for span in row.spans)
        for row in result
    )
    assert all(
        row.n_words == row.n_removed + len(split_words(row.text)) for row in result
    )


def test_removes_duplicates_at_every_offset_and_handles_edge_case_rows(spark):
    rng = Random(1)
    rows = edge_case_rows()
    for offset in range(19):
        for length in (34, 35, 36, 70):
            passage = random_text(rng, length)
            rows += [
                (
                    len(rows),
                    f"{random_text(rng, prefix_length)} {passage} {random_text(rng, prefix_length % 3)}",
                )
                for prefix_length in (offset, 7)
            ]
    rows += [(1, "again " * 36), (2, "once " * 35)]
    result = remove_repeated_passages(
        with_conflicting_columns(make_documents(spark, rows), "spans")
    ).collect()
    assert_matches_brute_force(result, rows, 35)
    assert_conflicting_columns_preserved(result)
    assert [row.text for row in result if row.doc_id == 9001] == [None]


@pytest.mark.parametrize("window, vocabulary", [(1, 3000), (8, 3)])
def test_removes_duplicates_in_random_text_across_window_sizes(
    spark, window, vocabulary
):
    rng = Random(window)
    rows = [
        (doc_id, random_text(rng, rng.randrange(60), vocabulary))
        for doc_id in range(100)
    ]
    assert_matches_brute_force(
        remove_repeated_passages(make_documents(spark, rows), window).collect(),
        rows,
        window,
    )


def test_preserves_whitespace_in_retained_text(spark):
    rows = [(1, "Title\n\na b\tc d\nThe  end"), (2, "a b c d")]
    first, second = (
        remove_repeated_passages(make_documents(spark, rows), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert (first.text, first.spans, second.text) == ("Title\n\nThe  end", [(1, 5)], "")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_report_hashes_retained_words_on_sample_data(spark, data_dir):
    source = str(data_dir / "sf0.01")
    expected = brute_force(
        read_table(spark, source, "documents").select("doc_id", "text").collect(), 35
    )
    assert Counter(map(tuple, substring_dedup(spark, source).collect())) == Counter(
        (
            doc_id,
            n_removed + len(retained_words),
            n_removed,
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, n_removed, retained_words in expected
    )
