"""Classify candidate spans using boosted trees, calibrated probabilities and a threshold per PII kind."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa

from waybill.llm.boosting import BoostedTrees, fit_trees, sigmoid
from waybill.llm.pii.candidates import generate_candidates
from waybill.llm.pii.examples import generate_synthetic_examples
from waybill.llm.pii.features import span_features
from waybill.llm.pii.spans import KINDS, Span

_THRESHOLDS = np.linspace(0.3, 0.95, 14)
_NEWTON_STEPS = 30
_DEFAULT_EXAMPLES = 6000


@dataclass(frozen=True)
class Detector:
    """PII classifier: boosted trees, a linear calibration of margins to log-odds, and a minimum probability per kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def select(self, texts: pa.Array) -> list[tuple[int, Span, float]]:
        """Return the row index, span and probability of each candidate that meets its threshold. Spans may overlap."""
        if not (candidates := generate_candidates(texts)):
            return []
        probabilities = sigmoid(
            self.slope * self.trees.margins(_feature_matrix(candidates))
            + self.intercept
        )
        scored = zip(candidates, probabilities.tolist())
        return [
            (row, span, probability)
            for (row, span), probability in scored
            if probability >= self.thresholds[span.kind]
        ]


def fit_detector(
    examples: Iterable[tuple[str, Sequence[Span]]],
    min_precision: float = 0.97,
    max_examples: int = 50_000,
) -> Detector:
    """Train on the first ``max_examples`` labelled texts. A candidate is positive if it equals a labelled span.

    Two thirds of the texts are used to fit the trees. The rest are held out for Platt scaling and for choosing the
    lowest threshold that achieves ``min_precision`` for each kind.
    """
    examples = list(islice(examples, max_examples))
    candidates = generate_candidates(
        pa.array([text for text, _ in examples], pa.string())
    )
    if not candidates:
        raise ValueError("The examples hold nothing that looks like personal data.")
    features = _feature_matrix(candidates)
    labels = np.array([span in examples[row][1] for row, span in candidates], float)
    kinds = np.array([span.kind for _, span in candidates])
    held_out = np.array([row % 3 == 0 for row, _ in candidates])

    trees = fit_trees(
        features[~held_out], labels[~held_out], trees=60, depth=5, rate=0.3
    )
    margins, labels, kinds = (
        trees.margins(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    slope, intercept = _platt_scaling(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _threshold(
            probabilities[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in KINDS
    }
    return Detector(trees, slope, intercept, thresholds)


@cache
def default_detector() -> Detector:
    """Return a detector trained on synthetic examples, for unlabelled corpora. Training is deterministic."""
    return fit_detector(generate_synthetic_examples(_DEFAULT_EXAMPLES))


def _feature_matrix(candidates: dict[tuple[int, Span], str]) -> np.ndarray:
    return np.array(
        [
            np.float32(span_features(text, span))
            for (_, span), text in candidates.items()
        ]
    )


def _platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of labels on margins. Label smoothing keeps coefficients finite on separable data."""
    n_positives = labels.sum()
    targets = np.where(
        labels > 0,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * predicted * (1 - predicted)
        ) @ inputs + 1e-6 * np.identity(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - predicted))
    return float(coefficients[0]), float(coefficients[1])


def _threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    predicted_positive = probabilities >= _THRESHOLDS[:, None]
    meets_precision = (
        predicted_positive @ labels >= min_precision * predicted_positive.sum(axis=1)
    )
    return float(_THRESHOLDS[meets_precision.argmax() if meets_precision.any() else -1])
