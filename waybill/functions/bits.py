"""Bitmask helpers for small sets, which are much cheaper to aggregate as integers than as arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bit_mask(position: Column) -> Column:
    """Return a bigint with only the bit at ``position`` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )


def count_distinct_remainders(value: Column) -> Column:
    """Return an aggregate expression that counts distinct values modulo 64."""
    return F.bit_count(F.bit_or(bit_mask(value)))
