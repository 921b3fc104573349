"""Build a corpus's word shingle sets and prune them for the similarity join."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import lengths_to_offsets, to_list_array
from waybill.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    document_key,
    checkpoint_step,
    group_totals,
    keyed_texts,
    text_or_empty,
)
from waybill.llm.tasks import map_texts
from waybill.llm.uniqueness import HashBatch, find_unique_hashes
from waybill.llm.words import Words, rolling_hashes


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the text index of each hash."""
    words = Words(pc.ascii_lower(texts))
    # Zero-pad after each text so a short text's shingle does not include words from the next text.
    padded_indices = np.arange(len(words)) + words.owners * width
    padded = np.zeros(len(words) + len(texts) * width, np.uint64)
    padded[padded_indices] = words.hashes()
    starts = words.starts_run(width) | (words.positions == 0)
    shingles = rolling_hashes(padded, width)[padded_indices[starts]]
    text_ids = words.owners[starts]
    for start, end in pairwise(lengths_to_offsets(np.bincount(text_ids)).tolist()):
        shingles[start:end].sort()
    distinct = (shingles != np.roll(shingles, 1)) | (words.positions[starts] == 0)
    return shingles[distinct], text_ids[distinct]


def shingle_documents(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each row's ``doc_id``, ``KEY`` and ``n_shingles``, plus ``shingles`` and ``set_id`` for join candidates.

    A document cannot match if more than ``1 - threshold`` of its shingles are unique to it, which is true of most.
    Checking a hash range twice that wide is enough to prove this. Documents that are not ruled out remain candidates.
    """
    max_hash = np.uint64(min(2 * (1 - threshold), 1) * (2**64 - 1) // 1)

    def sample_shingles(texts: pa.Array) -> HashBatch:
        shingles, text_ids = shingle_sets(texts, width)
        in_range = shingles <= max_hash
        return HashBatch(shingles[in_range], text_ids[in_range])

    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, text_ids = shingle_sets(batch["text"], width)
        sizes = np.bincount(text_ids, minlength=batch.num_rows)
        max_overlap = sizes - batch["n_unique"].fill_null(0).to_numpy()
        is_candidate = (sizes > 0) & (
            max_overlap * threshold.denominator >= sizes * threshold.numerator
        )
        hashes = shingles[is_candidate[text_ids]].view(np.int64)
        offsets = lengths_to_offsets(sizes * is_candidate)
        set_ids = [
            xxhash.xxh3_128_digest(hashes[a:b]) if a < b else None
            for a, b in pairwise(offsets.tolist())
        ]
        columns = {
            "n_shingles": sizes,
            "set_id": pa.array(set_ids, pa.binary()),
            "shingles": to_list_array(hashes, offsets),
        }
        return pa.record_batch(
            {name: batch[name] for name in ("doc_id", *KEY)} | columns
        )

    unique_counts = (
        find_unique_hashes(keyed_texts(docs), sample_shingles)
        .groupBy(*KEY)
        .agg(F.count("*").alias("n_unique"))
    )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *document_key(),
        text_or_empty().alias("text"),
    )
    with_counts = texts.join(
        checkpoint_step(unique_counts).hint("shuffle_hash"), list(KEY), "left"
    )
    schema = f"doc_id long, {KEY_SCHEMA}, n_shingles long, set_id binary, shingles array<long>"
    return checkpoint_step(map_texts(with_counts, shingle_batch, schema))


def assign_node_ids(shingled: DataFrame) -> DataFrame:
    """Deduplicate the candidate sets and assign each a ``node`` id. Duplicates skip the rest of the join."""
    sets = (
        shingled.filter(F.col("set_id").isNotNull())
        .groupBy("set_id")
        .agg(F.first("shingles").alias("shingles"))
    )
    return checkpoint_step(sets.withColumn("node", F.monotonically_increasing_id()))


def sort_tokens_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``node, size, tokens, centrality`` for each set with enough shared shingles to reach ``threshold``.

    ``tokens`` holds the shared shingles by ascending frequency. Unique shingles would sort first but never match, so
    they are omitted. Among similar sets, the one with the highest ``centrality`` overlaps most with the others.
    """
    entries = sets.select(
        "node",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("token"),
    )
    shared_tokens = group_totals(
        entries, "token", F.count("*").alias("frequency")
    ).filter(F.col("frequency") > 1)
    return checkpoint_step(
        entries.join(shared_tokens, "token")
        .repartition("node")
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "token")))["token"].alias(
                "tokens"
            ),
            (F.sum("frequency") / F.col("size")).alias("centrality"),
        )
        .filter(
            F.size("tokens").cast("long") * threshold.denominator
            >= F.col("size") * threshold.numerator
        )
    )
