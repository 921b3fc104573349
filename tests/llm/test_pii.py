"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import base64
import hashlib
import re
import textwrap
from collections import Counter
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from waybill.llm.corpus import read_table
from waybill.llm.pii.detector import default_detector
from waybill.llm.pii.examples import generate_synthetic_examples
from waybill.llm.pii.redaction import redact_personal_data
from waybill.llm.pii.spans import find_base_spans, passes_luhn
from waybill.llm.queries import personal_data

REDACTIONS = {
    "😀 ann.lee@mail.example.com, 10.0.0.255": "😀 [EMAIL], [IP]",
    "Pay with 4111 1111 1111 1111 or ring +44 20 7946 0958.": "Pay with [CARD] or ring [PHONE].",
    "Schreib an jürgen@beispiel.de bitte": "Schreib an [EMAIL] bitte",
    "She is maria [at] example [dot] org now": "She is [EMAIL] now",
    "Please call (212) 555-0187 after six": "Please call [PHONE] after six",
    "His SSN is 987-65-4320.": "His SSN is [SSN].",
    "IBAN DE89 3704 0044 0532 0130 00 please": "IBAN [IBAN] please",
    'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"': 'token = "[SECRET]"',
    "A login from 2001:db8::8a2e:370 failed": "A login from [IP] failed",
    "My card number 4111 1111 1111 1112 was refused": "My card number [CARD] was refused",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "The war lasted 1914-1918, and the treaty is of 1919-06-28.",
    "Your order 5550123456 left at 12:30:45.",
    "Fixed in commit 9f8e7d6c5b4a39281706f5e4d3c2b1a098765432 last week",
    "Visit us at example.org, or read ISBN 978-3-161-48410-0.",
    "The city has a population of 3 645 000.",
]


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(value: str) -> bool:
        return (
            sum(
                d if n % 2 == 0 else d * 2 - 9 * (d > 4)
                for n, d in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@.+- (_aé1",
                "a@b.c",
                "@x.y",
                "1.2.",
                "0255",
                "256",
                "+4930",
                "4111111111111111",
            ]
        )
    )
)
def test_linear_scan_matches_reference_regexes(parts):
    assert list(find_base_spans("".join(parts))) == find_reference_spans("".join(parts))


def test_detector_is_accurate_and_calibrated_on_unseen_sentences():
    texts, labelled_spans = zip(*generate_synthetic_examples(3000, seed=1))
    expected = {
        (row, span) for row, spans in enumerate(labelled_spans) for span in spans
    }
    predicted = {
        (row, span): probability
        for row, span, probability in default_detector().select(pa.array(texts))
    }
    true_positives = len(expected & predicted.keys())
    assert true_positives >= 0.95 * len(expected) and true_positives >= 0.95 * len(
        predicted
    )
    assert abs(sum(predicted.values()) - true_positives) <= 0.02 * len(predicted)


def test_luhn_invalid_numbers_are_rarely_flagged_without_context():
    rng = Random(2)
    numbers = [str(rng.randrange(2 * 10**15, 10**16)) for _ in range(600)]
    texts = [
        f"{random_text(rng, 6)} {number} {random_text(rng, 6)}"
        for number in numbers
        if not passes_luhn(number)
    ]
    assert len(default_detector().select(pa.array(texts))) <= 0.01 * len(texts)


def test_fully_redacts_long_secrets_and_preserves_embedded_files(spark):
    def random_base64(size: int) -> str:
        return base64.b64encode(Random(size).randbytes(size)).decode()

    pem_key = f"-----BEGIN RSA PRIVATE KEY-----\n{textwrap.fill(random_base64(1190), 64)}\n-----END RSA PRIVATE KEY-----"
    jwt = (
        f"eyJ{random_base64(27)}.eyJ{random_base64(300)}.{random_base64(33)}".translate(
            str.maketrans("+/", "-_")
        )
    )
    expected = {
        f"I pasted {jwt} by mistake": "I pasted [SECRET] by mistake",
        f"It reads\n{pem_key}\nand so on": "It reads\n[SECRET]\nand so on",
        f'api_key = "{random_base64(30_000)}"': 'api_key = "[SECRET]"',
    }
    non_secret_texts = [
        f'<img src="data:image/png;base64,{random_base64(30_000)}">',
        "-----BEGIN PRIVATE KEY-----\n" * 5000,
    ]
    result = redact_personal_data(
        make_documents(spark, list(enumerate([*expected, *non_secret_texts])))
    ).collect()
    assert {row.text: row.redacted for row in result if row.spans} == expected


def test_redacts_pii_and_preserves_non_pii_and_edge_case_rows(spark):
    long_text = (
        "1" * 100_000 + " " + "a" * 100_000 + " " + "@" * 50_000 + " " + "a." * 50_000
    )
    expected = REDACTIONS | {f"{long_text} bo@example.net": f"{long_text} [EMAIL]"}
    rows = [*enumerate([*expected, *NON_PII_TEXTS]), *edge_case_rows()]
    result = redact_personal_data(
        with_conflicting_columns(make_documents(spark, rows), "spans")
    ).collect()
    assert {
        row.text: row.redacted
        for row in result
        if row.spans or row.redacted != row.text
    } == expected
    assert Counter(row[:2] for row in result) == Counter(rows)
    assert [row.spans for row in result if row.doc_id == 0] == [
        [("email", 2, 26, None), ("ip", 28, 38, None)]
    ]
    assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert redact_personal_data(make_documents(spark, [])).collect() == []


def test_report_includes_all_base_spans_on_sample_data(spark, data_dir):
    source = str(data_dir / "sf0.01")
    texts = dict(
        read_table(spark, source, "documents").select("doc_id", "text").collect()
    )
    report = personal_data(spark, source).collect()
    assert len(report) == len(texts)
    for row in report:
        base_spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        kind_counts = Counter(span[0] for span in base_spans)
        assert row[1:5] == (
            kind_counts["email"],
            kind_counts["ip"],
            kind_counts["card"],
            kind_counts["phone"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert ("secret" in row.spans) == ('token = "' in texts[row.doc_id].lower())
        assert re.search(r"@|\d\d", texts[row.doc_id]) or not row.spans
