"""Tests for the bounded batch memoisation cache."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.tokens.memo import BatchMemoCache


def test_batch_cache_is_correct_while_filling_at_capacity_and_after_reset():
    rng = Random(1)
    cache = BatchMemoCache(pc.binary_reverse, capacity=100)
    for _ in range(300):
        keys = [b"%d" % number for number in rng.sample(range(200), rng.randrange(30))]
        assert cache.look_up(pa.array(keys, pa.binary())).to_pylist() == [
            key[::-1] for key in keys
        ]


def test_batch_cache_computes_only_cache_misses():
    computed_batches = []

    def record_call(keys: pa.Array) -> pa.Array:
        computed_batches.append(keys.to_pylist())
        return keys

    cache = BatchMemoCache(record_call, capacity=2)
    for keys in ([b"a", b"b"], [b"c", b"a"], [b"b", b"c"]):
        cache.look_up(pa.array(keys))
    assert computed_batches == [[b"a", b"b"], [b"c"], [b"c"]]
