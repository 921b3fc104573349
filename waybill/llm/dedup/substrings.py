"""Remove every passage that occurs more than once in a corpus, using fixed-size word blocks as anchors.

Each text is split into blocks of half a window, so every window contains a complete block: its anchor.

1. Index the blocks and probe them with a rolling hash at every word position in the corpus. A block with no hits
   cannot anchor a duplicate. This rules out most of the corpus while shuffling only four bytes per word.
2. Extend each hit to a full window, trying every split of the remaining words between left and right. Matching
   extensions are duplicates. They are grouped by a 128-bit fingerprint instead of compared pairwise, so the cost
   is linear in the number of copies, and counts are partially aggregated before the shuffle.
3. Merge overlapping extensions into maximal duplicate spans and remove them from the texts.

Steps 1 and 2 output only unique blocks and windows, so frequent ones are never joined back to their occurrences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import flatten_list_array, lengths_to_offsets, to_list_array
from waybill.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    join_results,
    checkpoint_step,
    keyed_texts,
    text_or_empty,
    unused_column_name,
    with_struct_fields,
)
from waybill.llm.tasks import map_column, map_texts
from waybill.llm.uniqueness import HashBatch, find_unique_hashes
from waybill.llm.words import Words, rolling_hashes, word_starts

_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs at another position, even in the same text.

    Adds ``n_words``, ``n_removed`` and ``spans``, the maximal duplicate spans as zero-based, end-exclusive word ranges.
    Words are compared exactly, ignoring the whitespace between them. All occurrences are removed, including the first,
    so ids and tie-breaking are irrelevant, and a duplicated row with at least ``window`` words loses all of them.
    Duplicates are detected on the original input, and the remaining text keeps its formatting. A null text stays null
    and, like an empty text, has no words.
    """
    matcher = _AnchorMatcher(window)
    texts = keyed_texts(docs)
    unique_blocks = checkpoint_step(
        find_unique_hashes(texts, matcher.index_and_probe)
        .groupBy(*KEY)
        .agg(F.collect_list("tag").alias("missed_blocks"))
    )

    with_unique_blocks = texts.join(
        unique_blocks.hint("shuffle_hash"), list(KEY), "left"
    )
    unique_windows = checkpoint_step(
        map_texts(
            with_unique_blocks,
            matcher.extend_hits,
            f"{KEY_SCHEMA}, start long, high long, low long",
        )
        .groupBy("high", "low")
        .agg(
            F.count("*").alias("occurrences"),
            *(F.max(name).alias(name) for name in (*KEY, "start")),
        )
        .filter(F.col("occurrences") == 1)
        .groupBy(*KEY)
        .agg(F.collect_list("start").alias("failed_extensions"))
    )

    temp_col = unused_column_name(docs)
    udf_input = F.struct(
        text_or_empty().alias("text"),
        f"{temp_col}.missed_blocks",
        f"{temp_col}.failed_extensions",
    )
    result = map_column(
        docs.sparkSession, matcher.cut_repeats, udf_input, _RESULT_SCHEMA
    )
    deduplicated = join_results(
        docs, unique_blocks.join(unique_windows, list(KEY), "full"), temp_col
    ).withColumn(temp_col, result)
    # The Python worker returns only modified texts, so fall back to the original for the rest.
    return with_struct_fields(
        deduplicated,
        F.col(temp_col).withField("text", F.coalesce(f"{temp_col}.text", "text")),
    ).drop(temp_col)


@dataclass(frozen=True)
class _AnchorMatcher:
    """Per-batch implementation of the three steps described in the module docstring."""

    window: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def index_and_probe(self, texts: pa.Array) -> HashBatch:
        words = Words(texts)
        hashes = rolling_hashes(words.hashes(), self.block)
        is_full_run = words.starts_run(self.block)
        is_block = is_full_run & (words.positions % self.block == 0)
        return HashBatch(
            hashes[is_block],
            words.owners[is_block],
            words.positions[is_block],
            hashes[is_full_run & ~is_block],
        )

    def extend_hits(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch["text"])
        starts = np.flatnonzero(self._starts_extension(words, batch["missed_blocks"]))
        high, low = (
            rolling_hashes(words.hashes(seed), self.window)[starts].view(np.int64)
            for seed in (1, 2)
        )
        keys = {name: batch[name].take(words.owners[starts]) for name in KEY}
        return pa.record_batch(
            {**keys, "start": words.positions[starts], "high": high, "low": low}
        )

    def cut_repeats(self, batch: pa.StructArray) -> pa.StructArray:
        texts, missed_blocks, failed_extensions = batch.flatten()
        words = Words(texts)
        is_duplicate_start = self._starts_extension(words, missed_blocks)
        is_duplicate_start[_flat_positions(words, failed_extensions)] = False
        row_indices, starts, ends = self._chain(
            words.owners[is_duplicate_start], words.positions[is_duplicate_start]
        )

        offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
        cleaned_texts = [
            (
                _remove_spans(text.as_buffer().to_pybytes(), starts[lo:hi], ends[lo:hi])
                if lo < hi
                else None
            )
            for text, lo, hi in zip(texts, offsets, offsets[1:])
        ]
        n_removed = np.bincount(row_indices, ends - starts, len(texts)).astype(np.int64)
        spans = to_list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
        )
        columns = [
            pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            words.counts,
            n_removed,
            spans,
        ]
        return pa.StructArray.from_arrays(
            columns, ["text", "n_words", "n_removed", "spans"]
        )

    def _starts_extension(self, words: Words, missed_blocks: pa.Array) -> np.ndarray:
        """Return a mask of the words that start a window whose anchor block had a hit."""
        has_hit = np.ones(len(words) + self.block, bool)
        has_hit[_flat_positions(words, missed_blocks)] = False
        return (
            words.starts_run(self.window)
            & has_hit[np.arange(len(words)) + -words.positions % self.block]
        )

    def _chain(
        self, row_indices: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge windows into maximal spans and return their row indices, starts and ends. The input must be sorted."""
        is_span_start = (np.diff(row_indices, prepend=-1) > 0) | (
            np.diff(starts, prepend=0) > self.window
        )
        return (
            row_indices[is_span_start],
            starts[is_span_start],
            starts[np.roll(is_span_start, -1)] + self.window,
        )


def _flat_positions(words: Words, positions: pa.Array) -> np.ndarray:
    """Convert per-text lists of word positions to indices into the flattened word array."""
    values, lengths = flatten_list_array(positions)
    return values + np.repeat(words.offsets[:-1], lengths)


def _remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the given word spans, and the whitespace following each, from ``text``."""
    bounds = np.append(word_starts(text), len(text))
    return b"".join(
        text[lo:hi] for lo, hi in zip([0, *bounds[ends]], [*bounds[starts], len(text)])
    )
