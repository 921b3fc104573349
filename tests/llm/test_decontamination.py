"""Tests for detecting leaked benchmark items, verbatim or with substituted parameters."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from waybill.llm.corpus import read_table
from waybill.llm.dedup.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from waybill.llm.dedup.item_windows import find_matching_windows
from waybill.llm.queries import benchmark_contamination
from waybill.session import create_small_dataframe

# The questions are synthetic test data.
QUESTION_TEMPLATE = "{} drove {} {} with {}. Then {} gave {} the car for {} more {}. How far did she drive in all?"
QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 12, "miles", "Bob", "Alice", "Bob", 12, "miles"
)
GERMAN_QUESTION = "welche straße führt vom alten hafen über die große brücke bis zum neuen markt im norden"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, GERMAN_QUESTION),
    (None, "why is the sky blue"),
    (4, None),
    (5, ""),
    (6, "7 " * 30),
]
CASES = {
    f"Homework: {QUESTION} Good luck.": [(1, True)],
    QUESTION.upper().replace(" ", " |\n"): [(1, True)],
    f"DAS {GERMAN_QUESTION.upper()}!": [(2, True)],
    f"{GERMAN_QUESTION} {QUESTION} {GERMAN_QUESTION}": [(1, True), (2, True)],
    " ".join(GERMAN_QUESTION.split()[:13]): [(2, True)],
    " ".join(GERMAN_QUESTION.split()[:12]): [],
    QUESTION_TEMPLATE.format(
        "Ali", "3,500.5", "km", "Émile", "Ali", "Émile", "3,500.5", "km"
    ).replace("she", "he"): [(1, False)],
    QUESTION_TEMPLATE.format(
        "Bob", "two", "hours", "Alice", "Bob", "Alice", "two", "hour"
    ): [(1, False)],
    QUESTION_TEMPLATE.format("Noor", 3, "km", "Ravi", "Ravi", "Noor", 3, "km"): [],
    QUESTION_TEMPLATE.format("Noor", 3, "km", "Noor", "Noor", "Noor", 3, "km"): [],
    QUESTION_TEMPLATE.format("Noor", 3, "km", "Ravi", "Noor", "Ravi", 4, "km"): [],
    QUESTION_TEMPLATE.format("Noor", 3, "km", "Ravi", "Noor", "Ravi", 3, "days"): [],
    "Why is the sky blue?": [(None, True)],
    "Children ask why is the sky blue and the grass green": [(None, True)],
    "9 " * 40: [],
}


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id long, text string")
    )


@pytest.mark.parametrize("large", [False, True])
def test_detects_verbatim_copies_and_consistent_substitutions(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    leaks = find_leaks(
        make_documents(spark, list(enumerate(CASES))), make_benchmark(spark)
    ).collect()
    expected = Counter(
        (doc_id, *leak)
        for doc_id, doc_leaks in enumerate(CASES.values())
        for leak in doc_leaks
    )
    assert Counter((row.key_id, row.item_id, row.verbatim) for row in leaks) == expected


@pytest.mark.parametrize("large", [False, True])
def test_detects_substitutions_in_number_heavy_questions(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    # The questions and name lists are synthetic test data.
    format_money = (
        "{0} has {1} {4} and {2} has {3} {4}. How many {4} do they have?".format
    )
    format_distance = (
        "{0} runs {1} {4} on Monday, {2} {4} on Tuesday and {3} {5} on Friday.".format
    )
    format_sum = "What is {}?".format
    items = [
        format_money("Tom", 5, "Ann", 7, "dollars"),
        format_distance("Sam", 3, 5, 4, "miles", "miles"),
        format_sum(" + ".join(map(str, range(20)))),
        "Ann, Bob, Cy, Di, Ed, Flo, Gus, Hal, Ida, Jo, Kit, Lu and Max",
    ]
    cases = {
        format_money("Tom", 5, "Ann", 9, "dollars"): [(0, 15)],
        f"try this: {format_money('Ravi', 2, 'Noor', 8, 'euros')} good luck": [(0, 15)],
        format_distance("Kim", 6, 2, 9, "km", "km"): [(1, 15)],
        format_distance("Kim", 6, 2, 9, "km", "km").removesuffix(" on Friday."): [
            (1, 13)
        ],
        format_distance("Kim", 6, 2, 9, "km", "km").removesuffix(" km on Friday."): [],
        format_distance("Kim", 6, 2, 9, "km", "hours"): [],
        format_sum(" + ".join(map(str, range(50, 70)))): [(2, 22)],
        " ".join(map(str, range(50, 90))): [],
        "Ned, Oz, Pat, Quin, Ray, Sue, Ty, Uma, Val, Wes, Xi, Yan and Zed": [],
    }
    leaks = find_leaks(
        make_documents(spark, list(enumerate(cases))),
        make_benchmark(spark, list(enumerate(items))),
    )
    expected = [
        (doc_id, *leak, False)
        for doc_id, doc_leaks in enumerate(cases.values())
        for leak in doc_leaks
    ]
    assert (
        sorted(leaks.select("key_id", "item_id", "matched_words", "verbatim").collect())
        == expected
    )


def test_number_heavy_prefix_matches_every_item_sharing_it(spark):
    # The questions are synthetic test data.
    format_prefix = (
        "{} runs {} miles on Monday, {} miles on Tuesday and {} miles on Friday".format
    )
    suffixes = [" ".join([letter * 3] * 14) for letter in "bcdfg"]
    items = [
        (item_id, f"{format_prefix('Sam', 3, 5, 4)} {suffix}")
        for item_id, suffix in enumerate(suffixes)
    ]
    leaks = find_leaks(
        make_documents(spark, [(1, format_prefix("Kim", 6, 2, 9))]),
        make_benchmark(spark, items),
    )
    assert sorted(leaks.select("item_id", "matched_words").collect()) == [
        (item_id, 15) for item_id in range(5)
    ]


@pytest.mark.parametrize("large", [False, True])
def test_detects_short_items_anywhere_in_longer_text(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    # The questions and surrounding text are synthetic test data.
    padding = "some other words stand here to make the text longer"
    phrases = {
        length: " ".join(letter * (length + 1) for letter in "bcdfghj"[:length])
        for length in range(1, 8)
    }
    items = [
        *phrases.items(),
        (8, "Who is the author of Emma?"),
        (9, "Tom has 5 apples"),
        (10, "Mount Everest"),
    ]
    cases = {
        **{
            f"{phrase} {padding}": [(length, True)]
            for length, phrase in phrases.items()
        },
        **{
            f"{padding} {phrase}": [(length, True)]
            for length, phrase in phrases.items()
        },
        **{f"{padding} {phrase.rpartition(' ')[0]}": [] for phrase in phrases.values()},
        f"{padding}: who is the author of Emma? {padding}": [(8, True)],
        f"{padding}. Who is the author of Ulysses? {padding}": [(8, False)],
        f"{padding}. Joyce is the author of Ulysses. {padding}": [],
        "Ann has 7 apples": [(9, False)],
        f"{padding} Mount Everest {padding}": [(10, True)],
        f"{padding} Lake Geneva {padding}": [],
    }
    leaks = find_leaks(
        make_documents(spark, list(enumerate(cases))), make_benchmark(spark, items)
    )
    expected = [
        (doc_id, *leak)
        for doc_id, doc_leaks in enumerate(cases.values())
        for leak in doc_leaks
    ]
    assert sorted(leaks.select("key_id", "item_id", "verbatim").collect()) == expected


def test_edge_case_rows_are_flagged_and_dropped_independently(spark):
    long_text = f"{random_text(Random(1), 50_000)} {GERMAN_QUESTION}"
    contaminated_rows = [
        (9007, QUESTION),
        (None, QUESTION),
        (1, GERMAN_QUESTION),
        (1, GERMAN_QUESTION),
        (2, long_text),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, edge_case_rows() + contaminated_rows), "contaminated"
    )
    flagged_rows = flag_contaminated(docs, make_benchmark(spark)).collect()
    clean_rows = drop_contaminated(docs, make_benchmark(spark)).collect()
    assert Counter(row[:2] for row in flagged_rows if row.contaminated) == Counter(
        contaminated_rows
    )
    assert Counter(tuple(row.item_ids) for row in flagged_rows) == {
        (): len(edge_case_rows()),
        (1,): 2,
        (2,): 3,
    }
    assert Counter(row[:2] for row in clean_rows) == Counter(edge_case_rows())
    assert_conflicting_columns_preserved(flagged_rows + clean_rows)


def test_boilerplate_alone_yields_no_candidates_but_counts_as_matched_words(spark):
    rng = Random(2)
    prefix = "which of the following statements is true of the old harbour at"
    suffixes = [
        " ".join("".join(rng.choices("bcdfg", k=9)) for _ in range(5))
        for _ in range(200)
    ]
    items = [(item_id, f"{prefix} {suffix}") for item_id, suffix in enumerate(suffixes)]
    duplicate_items = [(item_id, items[7][1]) for item_id in range(200, 300)]
    texts = [f"{prefix} dawn"] * 200 + [f"{prefix} {suffixes[7].split()[0]}"]
    docs, items = make_documents(spark, list(enumerate(texts))), make_benchmark(
        spark, items + duplicate_items
    )
    # Only the last document matches, against one distinct item text: six windows, each in two representations.
    assert find_matching_windows(docs, items, 8, F.lit(13)).count() == 12
    leaks = (
        find_leaks(docs, items).select("key_id", "item_id", "matched_words").collect()
    )
    assert sorted(leaks) == [(200, item_id, 13) for item_id in (7, *range(200, 300))]


def test_leaks_match_brute_force_for_items_with_shared_phrases(spark):
    rng = Random(3)
    phrases = [
        ["".join(rng.choices("bcdfg", k=9)) for _ in range(length)]
        for length in range(3, 15)
    ]

    def generate_texts(count: int, max_phrases: int) -> list[list[str]]:
        return [
            sum(rng.sample(phrases, rng.randint(1, max_phrases)), [])
            for _ in range(count)
        ]

    def count_matched_words(item: list[str], doc: list[str]) -> int:
        doc_windows = [
            doc[start : start + min(8, len(item))] for start in range(len(doc))
        ]
        starts = [
            start
            for start in range(max(len(item) - 7, 1))
            if item[start : start + 8] in doc_windows
        ]
        return len(
            {
                position
                for start in starts
                for position in range(start, min(start + 8, len(item)))
            }
        )

    docs = generate_texts(60, 5)
    items = generate_texts(60, 3)
    pairs = [
        (d, i, count_matched_words(item, doc))
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
    ]
    rows = [list(enumerate(map(" ".join, texts))) for texts in (docs, items)]
    leaks = find_leaks(make_documents(spark, rows[0]), make_benchmark(spark, rows[1]))
    expected = [
        (d, i, matched_words)
        for d, i, matched_words in pairs
        if matched_words >= min(13, len(items[i]))
    ]
    assert (
        sorted(leaks.select("key_id", "item_id", "matched_words").collect()) == expected
    )


def test_empty_tables(spark):
    assert (
        flag_contaminated(make_documents(spark, []), make_benchmark(spark)).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents(spark, [(1, QUESTION)]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_report_flags_only_contaminated_sample_documents_without_python_udfs(
    spark, data_dir
):
    sf_dir = str(data_dir / "sf0.01")

    def collect_ngrams(table: str) -> dict[int, set]:
        words_by_id = {
            row[0]: re.findall(r"\w+", row.text.upper())
            for row in read_table(spark, sf_dir, table).collect()
        }
        return {
            key: {tuple(words[n : n + 13]) for n in range(len(words) - 12)}
            for key, words in words_by_id.items()
        }

    items = collect_ngrams("benchmark")
    expected = {
        key: sorted(item for item in items if items[item] & ngrams)
        for key, ngrams in collect_ngrams("documents").items()
    }
    report = benchmark_contamination(spark, sf_dir)
    assert {row.doc_id: row.item_ids for row in report.collect()} == expected
    assert any(expected.values())
    assert not re.search(
        "Python|Arrow|Pandas", report._jdf.queryExecution().executedPlan().toString()
    )
