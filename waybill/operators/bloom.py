"""Bloom filtering to exclude non-matching rows without shuffling them, when the join keys are too many to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.bits import bit_mask
from waybill.operators.sizing import estimate_input_bytes

# The filter has at most 2^22 rows of one 64-bit word each, regardless of key count. The false positive rate is 3% at
# 30 million keys and one third at 100 million.
_WORD_INDEX_BITS = 22
_NUM_HASHES = 3
# Input of this size holds on the order of a hundred million keys.
_MAX_INPUT_BYTES = 2 * 1024**3


def should_use_bloom_filter(lookup: DataFrame) -> bool:
    """Return whether a Bloom filter of ``lookup`` would be selective enough to justify scanning the data twice."""
    return estimate_input_bytes(lookup) <= _MAX_INPUT_BYTES


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``lookup`` on ``keys`` and rows that definitely do not."""
    key_hash = F.col("_digest")
    word_index = F.shiftrightunsigned(key_hash, 64 - _WORD_INDEX_BITS)
    mask = reduce(
        Column.bitwiseOR,
        (bit_mask(F.shiftright(key_hash, 6 * index)) for index in range(_NUM_HASHES)),
    )

    def with_key_hash(side: DataFrame) -> DataFrame:
        # Cast first, as equal values only hash the same if they have the same type.
        return side.withColumn(
            "_digest",
            F.xxhash64(*(F.col(key).try_cast(df.schema[key].dataType) for key in keys)),
        )

    bloom_filter = F.broadcast(
        with_key_hash(lookup)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    candidates, unmatched = (
        with_key_hash(df).join(bloom_filter, might_contain, how).drop("_digest")
        for how in ("left_semi", "left_anti")
    )
    return candidates, unmatched
