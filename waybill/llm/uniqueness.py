"""Find the hashes that occur exactly once in a corpus, at a scale of roughly one hash per word.

Shuffling one row per hash is too expensive. Instead, each hash is reduced to a bucket ID and a 32-bit code, and each
batch emits one packed row of codes per bucket. The bucket count scales with the corpus, so the bucket size and the
collision rate within a bucket (about 0.1%) stay constant.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from waybill.llm.corpus import KEY, KEY_SCHEMA
from waybill.llm.tasks import map_texts
from waybill.operators.sizing import get_shuffle_partitions, estimate_input_bytes

_ENTRY_DTYPE = np.dtype(
    [("code", "<u4"), *((name, "<i8") for name in KEY), ("tag", "<i4")]
)
_INPUT_BYTES_PER_BUCKET = 8 << 20
_UNKNOWN_SIZE = 2**62


class HashBatch(NamedTuple):
    """The hashes computed for one batch of the corpus."""

    # Hashes to check for uniqueness, each with its row index in the batch and a tag passed through to the output.
    indexed: np.ndarray
    rows: np.ndarray
    tags: np.ndarray | int = 0
    # Additional occurrences that can make an indexed hash non-unique but are never returned themselves.
    probes: np.ndarray = np.empty(0, np.uint64)


def find_unique_hashes(
    texts: DataFrame, hash_fn: Callable[[pa.Array], HashBatch]
) -> DataFrame:
    """Return the ``KEY`` and ``tag`` of indexed hashes that occur exactly once. A few may be missed due to collisions.

    A hash repeated within a batch is shuffled once, without its key or tag, so frequent hashes do not skew a bucket.
    The result is independent of batch boundaries, and therefore deterministic across task retries.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    input_bytes = estimate_input_bytes(texts)
    num_buckets = num_partitions * (
        max(round(input_bytes / _INPUT_BYTES_PER_BUCKET / num_partitions), 1)
        if input_bytes < _UNKNOWN_SIZE
        else 1
    )

    def pack_hashes(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _pack(batch, hash_fn(batch["text"]), num_buckets)

    packed = map_texts(texts, pack_hashes, "bucket int, entries binary, others binary")
    # Assign buckets round-robin; hash partitioning would give some partitions several buckets and others none.
    repartitioned = packed.repartitionById(num_partitions, "bucket")
    return repartitioned.groupBy("bucket").applyInArrow(
        _find_unique_entries, f"{KEY_SCHEMA}, tag int"
    )


def _pack(batch: pa.RecordBatch, hashes: HashBatch, num_buckets: int) -> pa.RecordBatch:
    all_hashes = np.concatenate([hashes.indexed, hashes.probes])
    bucketed_codes = (
        (all_hashes >> 32) * np.uint64(num_buckets) >> 32 << 32
        | all_hashes.astype(np.uint32)
    ).view(np.int64)
    distinct_codes, counts = np.unique(bucketed_codes, return_counts=True)
    inverse_indices = np.searchsorted(
        distinct_codes, bucketed_codes[: len(hashes.indexed)]
    )
    unique_indices = np.flatnonzero(counts[inverse_indices] == 1)
    unique_indices = unique_indices[
        np.argsort(bucketed_codes[unique_indices] >> 32, kind="stable")
    ]
    other_codes = np.delete(distinct_codes, inverse_indices[unique_indices])

    entries = np.empty(len(unique_indices), _ENTRY_DTYPE)
    entries["code"], entries["tag"] = (
        bucketed_codes[unique_indices],
        np.broadcast_to(hashes.tags, len(inverse_indices))[unique_indices],
    )
    for name in KEY:
        entries[name] = batch[name].to_numpy()[hashes.rows[unique_indices]]
    nonempty_buckets = np.unique(distinct_codes >> 32)
    return pa.record_batch(
        {
            "bucket": nonempty_buckets.astype(np.int32),
            "entries": _pack_by_bucket(
                entries, bucketed_codes[unique_indices] >> 32, nonempty_buckets
            ),
            "others": _pack_by_bucket(
                other_codes.astype("<u4"), other_codes >> 32, nonempty_buckets
            ),
        }
    )


def _pack_by_bucket(
    values: np.ndarray, bucket_ids: np.ndarray, output_buckets: np.ndarray
) -> pa.Array:
    """Serialise ``values``, which must be sorted by bucket, into one byte string per bucket in ``output_buckets``."""
    offsets = (
        np.append(np.searchsorted(bucket_ids, output_buckets), len(values))
        * values.itemsize
    )
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(output_buckets), buffers)


def _find_unique_entries(bucket: pa.Table) -> pa.Table:
    entries = np.frombuffer(b"".join(bucket["entries"].to_pylist()), _ENTRY_DTYPE)
    codes = np.concatenate(
        [entries["code"], np.frombuffer(b"".join(bucket["others"].to_pylist()), "<u4")]
    )
    codes.sort()
    is_unique = ~np.isin(entries["code"], codes[1:][codes[1:] == codes[:-1]])
    return pa.table({name: entries[name][is_unique] for name in (*KEY, "tag")})
