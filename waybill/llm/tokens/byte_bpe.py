"""Byte-level BPE over a corpus, with tiktoken-compatible ids. Neither encoding nor decoding requires a shuffle."""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import lengths_to_offsets, to_list_array
from waybill.llm.corpus import text_or_empty, with_struct_fields
from waybill.llm.tasks import map_column
from waybill.llm.tokens.backtracking import BacktrackingEncoder, parse_ranks
from waybill.llm.tokens.vocabularies import broadcast_vocabulary, vocabulary_path

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
# The pattern the default ranks were trained with: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@lru_cache(maxsize=1)
def _get_encoder(rank_file: bytes, pattern: str) -> BacktrackingEncoder:
    """Return one encoder per worker process, so its caches are reused across tasks."""
    return BacktrackingEncoder(parse_ranks(rank_file), pattern)


@lru_cache(maxsize=1)
def _get_token_bytes(rank_file: bytes) -> pa.Array:
    """Return the token bytes indexed by id, with null for unused ids."""
    tokens = {rank: token for token, rank in parse_ranks(rank_file).items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def encode(
    docs: DataFrame, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. Each match of ``pattern`` is encoded separately, without special tokens.

    Null or empty text produces no tokens. Runtime is linear in the text length, even for a single long word. Rows are
    encoded independently, so document ids and duplicate rows do not affect the result.
    """
    ranks = broadcast_vocabulary(
        docs.sparkSession, ranks_path or vocabulary_path(DEFAULT_RANKS)
    )

    def encode_texts(texts: pa.Array) -> pa.Array:
        return _get_encoder(ranks.value, pattern).encode(texts)

    token_ids = map_column(
        docs.sparkSession, encode_texts, text_or_empty(), "array<int>"
    )
    return docs.withColumn("token_ids", token_ids).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


def decode(df: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Cast it to a string to get the text.

    The result is null if the list is null, or contains a null or an out-of-vocabulary id.
    """
    ranks = broadcast_vocabulary(
        df.sparkSession, ranks_path or vocabulary_path(DEFAULT_RANKS)
    )

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode(ranks.value, id_lists)

    token_ids = F.col("token_ids").cast("array<int>")
    return df.withColumn(
        "decoded", map_column(df.sparkSession, decode_ids, token_ids, "binary")
    )


def round_trip(
    docs: DataFrame, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one Python process per task, for validating the encoding.

    Also adds ``ids_sha256``, the digest of the ids as little-endian 32-bit integers.
    """
    ranks = broadcast_vocabulary(
        docs.sparkSession, ranks_path or vocabulary_path(DEFAULT_RANKS)
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        id_lists = _get_encoder(ranks.value, pattern).encode(texts)
        ids_per_doc = np.split(
            id_lists.values.to_numpy().astype("<u4"), id_lists.offsets.to_numpy()[1:-1]
        )
        digests = pa.array([hashlib.sha256(ids).hexdigest() for ids in ids_per_doc])
        columns = [
            id_lists,
            id_lists.value_lengths().cast(pa.int64()),
            digests,
            _decode(ranks.value, id_lists),
        ]
        return pa.StructArray.from_arrays(
            columns, ["token_ids", "n_tokens", "ids_sha256", "decoded"]
        )

    schema = "token_ids array<int>, n_tokens long, ids_sha256 string, decoded binary"
    return with_struct_fields(
        docs, map_column(docs.sparkSession, encode_and_decode, text_or_empty(), schema)
    )


def _decode(rank_file: bytes, id_lists: pa.Array) -> pa.Array:
    token_bytes = _get_token_bytes(rank_file)
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    token_lists = to_list_array(
        token_bytes.take(pc.if_else(in_range, ids, None)), lengths_to_offsets(lengths)
    )
    return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)
