"""Task-local set similarity join using set-relation skipping (Wang, Qin, Lin, Zhang and Chang, VLDB 2017).

*Index-level skipping.* Each posting list is split into blocks by set size, and each block is sorted by token
position. Once a position is too late to reach the required overlap, the rest of the block is skipped.

*Answer-level skipping.* If R is similar to a set Q whose overlaps are known, then for every set S
``|R & S| = |Q & S| + |(R - Q) & S| - |(Q - R) & S|``, so only the few tokens in which they differ are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from waybill.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges

# Reuse the base set's overlaps if the symmetric difference is at most this fraction of the probe's token count.
_MAX_DIFFERENCE = 0.5


class TokenSets:
    """Sets represented by their full ``sizes`` and their shared tokens, listed in the same global order."""

    def __init__(
        self,
        tokens: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ) -> None:
        vocabulary, self.tokens = np.unique(tokens, return_inverse=True)
        self.vocabulary_size = len(vocabulary)
        self.lengths = lengths
        self.sizes = sizes
        self.threshold = threshold
        self.offsets = lengths_to_offsets(lengths)
        self.owners = segment_ids(lengths)
        # The suffix length at the first common token of two sets is an upper bound on their overlap.
        self.remaining = self.offsets[self.owners + 1] - np.arange(len(tokens))
        self.in_prefix = (
            self.remaining * threshold.denominator
            >= sizes[self.owners] * threshold.numerator
        )

    def __len__(self) -> int:
        return len(self.sizes)

    def span(self, set_id: int) -> slice:
        """Return the set's slice of the flat arrays."""
        return slice(self.offsets[set_id], self.offsets[set_id + 1])

    def needed_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for sets of these sizes to meet the similarity threshold."""
        num, den = self.threshold.as_integer_ratio()
        return -(-num * (size + other_sizes) // (num + den))


class BlockIndex:
    """Inverted index over the prefixes of the sets marked as ``indexed``."""

    def __init__(self, sets: TokenSets, indexed: np.ndarray) -> None:
        entries = np.flatnonzero(sets.in_prefix & indexed[sets.owners])
        sizes = sets.sizes[sets.owners[entries]]
        self._blocks, block_ids = np.unique(
            sets.tokens[entries] << 32 | sizes, return_inverse=True
        )
        keys = block_ids << 32 | sizes - sets.remaining[entries]
        sort_order = np.argsort(keys)
        self._sets = sets
        self._entries = keys[sort_order]
        self._owners = sets.owners[entries[sort_order]]
        self._block_starts = lengths_to_offsets(np.bincount(block_ids))

    def candidates(self, probe: int) -> np.ndarray:
        """Return the indexed sets that pass the prefix, size and position filters for ``probe``."""
        sets, span = self._sets, self._sets.span(probe)
        size = sets.sizes[probe]
        prefix = sets.in_prefix[span]
        num, den = sets.threshold.as_integer_ratio()
        token_keys = sets.tokens[span][prefix] << 32
        min_size = -(-size * num // den)
        max_sizes = sets.remaining[span][prefix] * (num + den) // num - size
        first = np.searchsorted(self._blocks, token_keys + min_size)
        last = np.searchsorted(
            self._blocks, token_keys + np.minimum(max_sizes, 2**31), "right"
        )
        blocks = concat_ranges(first, np.maximum(last - first, 0))

        block_sizes = self._blocks[blocks] & 0xFFFFFFFF
        starts = self._block_starts[blocks]
        max_positions = block_sizes - sets.needed_overlap(size, block_sizes)
        ends = np.searchsorted(self._entries, (blocks << 32) + max_positions, "right")
        return np.flatnonzero(
            np.bincount(self._owners[concat_ranges(starts, ends - starts)])
        )


class OverlapCalculator:
    """Computes exact overlaps, reusing those of the last fully evaluated set (the base) if the probe is similar."""

    def __init__(self, sets: TokenSets) -> None:
        self._sets = sets
        self._holders = sets.owners[np.argsort(sets.tokens)]
        self._list_lengths = np.bincount(sets.tokens)
        self._list_starts = lengths_to_offsets(self._list_lengths)
        self._in_base = np.zeros(sets.vocabulary_size, bool)
        self._base = np.empty(0, np.intp)
        self._known = np.full(len(sets), -1)

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the number of tokens that ``probe`` shares with each candidate."""
        tokens = self._sets.tokens[self._sets.span(probe)]
        added = tokens[~self._in_base[tokens]]
        num_removed = len(self._base) - (len(tokens) - len(added))
        if len(added) + num_removed > _MAX_DIFFERENCE * len(tokens):
            self._rebase(tokens)
            return self._base_overlaps(candidates)
        removed = np.setdiff1d(self._base, tokens, assume_unique=True)
        return (
            self._base_overlaps(candidates)
            + (self._held(added) - self._held(removed))[candidates]
        )

    def _rebase(self, tokens: np.ndarray) -> None:
        self._in_base[self._base] = False
        self._in_base[tokens] = True
        self._base, self._known[:] = tokens, -1

    def _base_overlaps(self, candidates: np.ndarray) -> np.ndarray:
        sets = self._sets
        uncached = candidates[self._known[candidates] < 0]
        shared = self._in_base[
            sets.tokens[concat_ranges(sets.offsets[uncached], sets.lengths[uncached])]
        ]
        self._known[uncached] = np.diff(
            lengths_to_offsets(shared)[lengths_to_offsets(sets.lengths[uncached])]
        )
        return self._known[candidates]

    def _held(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each set contains. Intended for a small number of tokens."""
        entries = concat_ranges(self._list_starts[tokens], self._list_lengths[tokens])
        return np.bincount(self._holders[entries], minlength=len(self._sets))


def find_links(
    sets: TokenSets, indexed: np.ndarray, labels: np.ndarray, spanning: bool
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each set, its indexed matches with a different label, and their Jaccard similarities. Links are unique.

    If ``spanning``, labels are merged as matches are found, so only the links of a spanning forest are emitted.
    """
    index = BlockIndex(sets, indexed)
    calculator = OverlapCalculator(sets)
    labels = labels.copy()
    for probe in range(len(sets)):
        candidates = index.candidates(probe)
        candidates = candidates[
            (labels[candidates] != labels[probe])
            & ((candidates > probe) | ~indexed[probe])
        ]
        if not len(candidates):
            continue
        overlaps = calculator.overlaps(probe, candidates)
        matches = np.flatnonzero(
            overlaps >= sets.needed_overlap(sets.sizes[probe], sets.sizes[candidates])
        )
        if spanning:
            matched_labels, first_per_label = np.unique(
                labels[candidates[matches]], return_index=True
            )
            labels[np.isin(labels, matched_labels)], matches = (
                labels[probe],
                matches[first_per_label],
            )
        candidates = candidates[matches]
        overlaps = overlaps[matches]
        yield probe, candidates, overlaps / (
            sets.sizes[probe] + sets.sizes[candidates] - overlaps
        )
