"""Top-k inner product search within a block of vectors, scanning one block of dimensions at a time.

Uses branch and bound on vertically decomposed data (de Vries et al. 2002). By the Cauchy-Schwarz inequality, the
unscanned dimensions contribute at most the product of the two vectors' remaining norms.
"""

from __future__ import annotations

import math

import numpy as np

_DIMENSION_BLOCKS = 4
# Gathering one column from a dimension block costs about as much as multiplying this many without copying them.
_GATHER_COST = 6


def _remaining_norms(blocks: list[np.ndarray]) -> np.ndarray:
    """Return each vector's remaining norm after each dimension block, slightly inflated to cover rounding error."""
    squared_norms = np.array(
        [np.square(block.astype(np.float64)).sum(axis=0) for block in blocks]
    )
    return np.sqrt(
        [squared_norms[step + 1 :].sum(axis=0) for step in range(len(blocks))]
    ) * (1 + 1e-9)


class VerticalBlock:
    """Integer-valued vectors, vertically partitioned into dimension blocks with one column per vector."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        id_order = np.argsort(ids, kind="stable")
        self._ids = ids[id_order]
        # Scan the dimensions with the largest sum of squares first, so the bounds tighten early.
        dimension_order = np.argsort(-np.square(vectors.astype(np.float64)).sum(axis=0))
        self._dimensions = np.array_split(dimension_order, _DIMENSION_BLOCKS)
        self._slabs = [
            np.ascontiguousarray(vectors[np.ix_(id_order, block)].T)
            for block in self._dimensions
        ]
        self._remaining = _remaining_norms(self._slabs)

    def top_k(
        self, query: np.ndarray, k: int, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, ordered by descending score and then by id."""
        parts = [query[block] for block in self._dimensions]
        query_remaining = _remaining_norms(parts)
        candidates = np.flatnonzero(self._ids != excluded_id)
        scores = np.zeros(len(candidates), query.dtype)
        lower_bound = -math.inf
        for step, part in enumerate(parts):
            scores += self._products(part, step, candidates)
            if len(candidates) > k:
                # Any k full scores give a lower bound on the k-th best score. The current top k give a tight one.
                top = np.argpartition(scores, -k)[-k:]
                residual = sum(
                    self._products(parts[i], i, candidates[top])
                    for i in range(step + 1, len(parts))
                )
                lower_bound = max(lower_bound, (scores[top] + residual).min())
                pruned = lower_bound - scores > query_remaining[step] * self._remaining[
                    step
                ].take(candidates)
                keep_indices = np.flatnonzero(~pruned)
                candidates, scores = candidates.take(keep_indices), scores.take(
                    keep_indices
                )
        ranking = np.argsort(-scores, kind="stable")[:k]
        return self._ids[candidates[ranking]], scores[ranking]

    def _products(
        self, query_part: np.ndarray, step: int, columns: np.ndarray
    ) -> np.ndarray:
        block = self._slabs[step]
        if _GATHER_COST * len(columns) > block.shape[1]:
            return (query_part @ block).take(columns)
        return query_part @ block.take(columns, axis=1)
