"""Memoization caches with bounded memory usage."""

from __future__ import annotations

from collections.abc import Callable, Sized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CACHE_TURNOVER_FACTOR = 16


class MemoCache(dict):
    """A dictionary that computes missing values and caches them until the total key length reaches ``capacity``.

    Frequent keys appear early, so a full cache admits no new entries. It resets only after misses total many times its
    capacity, in case the input has drifted. A hit is a plain lookup, several times faster than ``functools.lru_cache``.
    """

    def __init__(self, compute: Callable, capacity: int) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._offered = 0

    def __missing__(self, key: Sized):
        value = self._compute(key)
        self._offered += len(key)
        if self._offered <= self._capacity:
            self[key] = value
        elif self._offered > _CACHE_TURNOVER_FACTOR * self._capacity:
            self.clear()
            self._offered = 0
        return value


class BatchMemoCache:
    """A bytes-to-bytes :class:`MemoCache` for large batches of keys. Backed by Arrow, so hits avoid Python overhead."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array], capacity: int) -> None:
        self._compute, self._capacity = compute, capacity
        self._start_afresh()

    def look_up(self, keys: pa.Array) -> pa.Array:
        """Return the value for each key, computing any cache misses. Keys must be distinct."""
        # Build the hash table on the batch: it fits in the CPU cache, and the cached keys are scanned sequentially.
        batch_indices = pc.index_in(self._keys, keys)
        hits = batch_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(keys)), hits)
        new_keys = keys.take(misses)
        new_values = self._compute(new_keys)
        values = pa.concat_arrays(
            [self._values.filter(batch_indices.is_valid()), new_values]
        )
        self._offer(new_keys, new_values)
        order = np.empty(len(keys), np.intp)
        order[np.concatenate([hits, misses])] = np.arange(len(keys))
        return values.take(order)

    def _offer(self, keys: pa.Array, values: pa.Array) -> None:
        self._offered += int(pc.binary_length(keys).to_numpy().sum())
        if self._offered <= self._capacity:
            self._keys, self._values = pa.concat_arrays(
                [self._keys, keys]
            ), pa.concat_arrays([self._values, values])
        elif self._offered > _CACHE_TURNOVER_FACTOR * self._capacity:
            self._start_afresh()

    def _start_afresh(self) -> None:
        self._keys = self._values = pa.array([], pa.binary())
        self._offered = 0
