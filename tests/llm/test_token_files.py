"""Round-trip tests for token files and their entropy coder, using the tokenizers library as the reference."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from waybill.llm.corpus import read_table
from waybill.llm.queries import token_files_round_trip
from waybill.llm.tokens.blocks import pack_block, unpack_block
from waybill.llm.tokens.rans import CorruptTokenFile, FrequencyTable
from waybill.llm.tokens.token_files import (
    DEFAULT_TOKENIZER,
    read_token_files,
    write_token_files,
)
from waybill.llm.tokens.word_tokenizer import WordTokenizer


def load_reference_encoder(path: Path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 300_001])
@pytest.mark.parametrize("alphabet", [1, 2, 50_000])
def test_rans_coder_is_lossless_and_near_entropy_bound(count, alphabet):
    symbols = np.random.default_rng(count).zipf(1.3, count) % alphabet
    counts = np.bincount(symbols, minlength=1)
    table = FrequencyTable.from_bytes(FrequencyTable.from_counts(counts).to_bytes())
    states, words = table.encode(symbols)
    assert np.array_equal(table.decode(states, words, count), symbols)
    assert 32 * len(words) <= 1.01 * np.log2(count / counts[symbols]).sum()


def test_unpack_block_rejects_corrupt_bytes_and_mismatched_frequency_table():
    table = FrequencyTable.from_counts(np.array([5, 3, 2]))
    block = pack_block(
        table, pa.array([7, None]), np.array([90, 1]), np.array([0, 2, 1] * 30 + [1])
    )
    assert [column.to_pylist() for column in unpack_block(table, block)] == [
        [7, None],
        [[0, 2, 1] * 30, [1]],
    ]
    for offset in range(len(block)):
        with pytest.raises(CorruptTokenFile):
            unpack_block(
                table, block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )
    with pytest.raises(CorruptTokenFile, match="another frequency table"):
        unpack_block(FrequencyTable.from_counts(np.array([1, 1, 1])), block)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(tokenizer_dir, name):
    rng = Random(1)
    parts = [
        *" \n\t\x0b\u00a0\u2003\x85\x1c'.1eEİΣß世\u0301",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(2000)]
    texts += [f"a{char}B {char}1{char} {char}" for char in map(chr, range(0x400))]
    texts += [
        f"J{char}, a.{char} IT'S.'LL{char}? _.é.1," for char in map(chr, range(0x400))
    ]
    texts += ["<|ENDOFTEXT|> End.<|endoftext|>."]
    tokenizer = WordTokenizer((tokenizer_dir / name).read_bytes(), 1)
    packed = [
        ids
        for batch in (texts[:1000], texts[1000:])
        for ids in tokenizer.encode(pa.array(batch)).to_pylist()
    ]
    encoded = [tuple(np.frombuffer(ids, tokenizer.id_type)) for ids in packed]
    assert encoded == list(map(load_reference_encoder(tokenizer_dir / name), texts))


def test_edge_case_rows_round_trip_in_order_across_files_and_blocks(
    spark, configure, target, tokenizer_dir
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(2)
    encode = load_reference_encoder(tokenizer_dir / DEFAULT_TOKENIZER)
    rows = [
        *edge_case_rows(),
        *((doc_id, random_text(rng, 30)) for doc_id in rng.sample(range(999), 200)),
    ]
    block_index = write_token_files(
        with_conflicting_columns(make_documents(spark, rows), "tie"),
        target,
        block_tokens=500,
    ).collect()
    result = read_token_files(spark, target).orderBy("start").collect()
    assert len(block_index) > 2 * len({block.file for block in block_index}) > 8
    assert Counter((row.doc_id, tuple(row.token_ids)) for row in result) == Counter(
        (doc_id, encode(text)) for doc_id, text in rows
    )
    assert [row.doc_id for row in result] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
        None,
    ]
    assert [row.start for row in result] == list(
        accumulate((len(row.token_ids) for row in result[:-1]), initial=0)
    )


def test_read_rejects_corrupt_file_and_write_rejects_existing_output(spark, target):
    docs = make_documents(spark, [(1, "some words")])
    file = Path(target, write_token_files(docs, target).first().file)
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(Exception, match="fails its checksum"):
        read_token_files(spark, target).collect()
    with pytest.raises(FileExistsError):
        write_token_files(docs, target)


def test_empty_input_returns_no_rows(spark, target):
    write_token_files(make_documents(spark, []), target)
    assert read_token_files(spark, target).collect() == []


def test_report_matches_reference_on_sample_data(spark, data_dir, tokenizer_dir):
    source = str(data_dir / "sf0.001")
    encode = load_reference_encoder(tokenizer_dir / DEFAULT_TOKENIZER)
    expected, start = [], 0
    for row in read_table(spark, source, "documents").orderBy("doc_id").collect():
        ids = np.array(encode(row.text), "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, token_files_round_trip(spark, source).collect())) == expected
    )
