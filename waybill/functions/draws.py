"""Deterministic pseudo-random values, hashed from the row key so they are stable across retries and repartitioning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2**32


def portable_hash(salt: str, key: Column | str) -> Column:
    """Hash ``salt:key`` to an integer in ``[0, HASH_RANGE)``, reproducible on any system that supports MD5."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def weighted_choice(
    uniform: Column, cutoffs: Sequence[float], values: Sequence[object] | None = None
) -> Column:
    """Return the value for the first cumulative cutoff strictly above ``uniform``, or the last value if there is none.

    ``values`` must have one more element than ``cutoffs``. It defaults to consecutive integers starting at 1.
    """
    values = range(1, len(cutoffs) + 2) if values is None else values
    if len(values) != len(cutoffs) + 1 or list(cutoffs) != sorted(cutoffs):
        raise ValueError("Give rising cut-offs, and one value more than cut-offs.")
    bucket_index = sum(
        ((uniform >= cutoff).cast("int") for cutoff in cutoffs), F.lit(0)
    )
    return F.lit(list(values))[bucket_index]


@dataclass(frozen=True)
class RowRandom:
    """Deterministic per-row random generator keyed on the ``identity`` column. Each salt gives an independent value."""

    seed: int
    identity: str

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Return a uniformly distributed value in ``[low, high)``."""
        hash_value = F.shiftrightunsigned(
            F.xxhash64(F.lit(f"{self.seed}:{salt}"), self.identity), 32
        )
        return low + hash_value / HASH_RANGE * (high - low)

    def rounded(self, salt: str, low: int, high: int) -> Column:
        """Return a uniform value rounded to an integer. ``low`` and ``high`` are half as likely as other values."""
        return F.rint(self.uniform(salt, low, high)).cast("bigint")
