"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import unicodedata
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    edge_case_rows,
    with_conflicting_columns,
)
from waybill.llm.corpus import read_table
from waybill.llm.queries import byte_bpe_round_trip
from waybill.llm.tokens.backtracking import BacktrackingEncoder, parse_ranks
from waybill.llm.tokens.byte_bpe import DEFAULT_RANKS, SPLIT_PATTERN, decode, encode
from waybill.session import create_small_dataframe


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return parse_ranks((tokenizer_dir / DEFAULT_RANKS).read_bytes())


def test_unicode_characters_and_long_runs_match_tiktoken(ranks):
    assigned_chars = [
        chr(cp)
        for cp in range(0x20000)
        if unicodedata.category(chr(cp)) not in ("Cn", "Cs")
    ]
    texts = [
        "".join(f"a{char}1{char} {char}" for char in assigned_chars),
        "".join(assigned_chars),
    ]
    texts += [
        unit * 3001
        for unit in (
            " ",
            "\n",
            "a",
            "ab",
            "=",
            "0",
            "é",
            "ха",
            " \n",
            "It's <|endoftext|> 'LL",
        )
    ]
    encoded = BacktrackingEncoder(ranks, SPLIT_PATTERN).encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(make_tiktoken_encoder(ranks), texts))


def test_letter_and_digit_classification_matches_tiktoken_for_all_code_points():
    # With these ranks, "a" and "1" merge with the next byte unless the text is split between them.
    tokens = [
        prefix + bytes([value]) for prefix in (b"", b"a", b"1") for value in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    characters = [
        chr(cp) for cp in range(0x110000) if unicodedata.category(chr(cp)) != "Cs"
    ]
    texts = [
        sep.join(characters[start : start + 500])
        for start in range(0, len(characters), 499)
        for sep in "a1"
    ]
    encoded = BacktrackingEncoder(ranks, SPLIT_PATTERN).encode(pa.array(texts))
    tiktoken_encode = make_tiktoken_encoder(ranks)
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, encoded)
        if ids.as_py() != tiktoken_encode(text)
    ] == []


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
    st.lists(st.text("abc", max_size=40), min_size=1),
)
def test_merges_match_tiktoken_for_arbitrary_ranks(tokens, texts):
    vocabulary = [*(bytes([value]) for value in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    encoded = BacktrackingEncoder(ranks, SPLIT_PATTERN).encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(make_tiktoken_encoder(ranks), texts))


def test_edge_case_rows_round_trip_losslessly(spark, ranks):
    result = decode(
        encode(
            with_conflicting_columns(
                make_documents(spark, edge_case_rows()), "token_ids", "decoded"
            )
        )
    ).collect()
    tiktoken_encode = make_tiktoken_encoder(ranks)
    assert Counter(row[:2] for row in result) == Counter(edge_case_rows())
    assert all(
        row.token_ids == tiktoken_encode(row.text or "")
        and row.n_tokens == len(row.token_ids)
        for row in result
    )
    assert all(row.decoded == (row.text or "").encode() for row in result)
    assert_conflicting_columns_preserved(result)


def test_unknown_ids_decode_to_null(spark):
    token_ids_df = create_small_dataframe(
        spark,
        [(None,), ([None],), ([-1],), ([0, 10**6],), ([],), ([0],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in decode(token_ids_df).collect()] == [
        None,
        None,
        None,
        None,
        b"",
        b"!",
    ]


def test_empty_input_returns_no_rows(spark):
    assert decode(encode(make_documents(spark, []))).collect() == []


def test_report_matches_tiktoken_on_sample_data(spark, data_dir, ranks):
    sf_dir = str(data_dir / "sf0.01")
    tiktoken_encode = make_tiktoken_encoder(ranks)
    encoded = (
        (row, np.array(tiktoken_encode(row.text), "<u4"))
        for row in read_table(spark, sf_dir, "documents").collect()
    )
    assert sorted(map(tuple, byte_bpe_round_trip(spark, sf_dir).collect())) == sorted(
        (
            row.doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(row.text.encode()).hexdigest(),
        )
        for row, ids in encoded
    )
