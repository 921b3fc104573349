"""Language-agnostic, document-level text quality features, vectorised over a batch."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.arrays import segment_ids
from waybill.llm.words import Words, rolling_hashes

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "line_break": b"\n",
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+=@^_|~\\/",
    "bracket": b"<>[]{}()",
    "not_ascii": bytes(range(128, 256)),
}


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute each statistic for every text. All values are finite, and empty texts get zeros."""
    words = Words(texts)
    return {
        **_byte_statistics(texts),
        **_word_statistics(words),
        **_repetition_statistics(words),
        **_line_statistics(texts),
    }


def statistics_matrix(texts: pa.Array) -> np.ndarray:
    """Return the statistics as a feature matrix with one row per text."""
    return np.column_stack(list(text_statistics(texts).values())).astype(np.float32)


def _group_mean(
    values: np.ndarray, group_ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return np.bincount(group_ids, values, len(counts)) / np.maximum(counts, 1)


def _group_max(values: np.ndarray, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    maxima = np.zeros(n_groups, values.dtype)
    np.maximum.at(maxima, group_ids, values)
    return maxima


def _group_value_counts(
    codes: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and group id of each distinct (group, 32-bit code) pair."""
    pairs, counts = np.unique(
        group_ids << 32 | codes.astype(np.uint32), return_counts=True
    )
    return counts, pairs >> 32


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    contents = texts.cast(pa.large_binary()).to_pylist()
    histograms = np.array(
        [
            np.bincount(np.frombuffer(content, np.uint8), minlength=256)
            for content in contents
        ]
    )
    sizes = histograms.sum(axis=1)
    fractions = histograms / np.maximum(sizes, 1)[:, None]
    return {
        "log_bytes": np.log1p(sizes),
        "byte_entropy": -(
            fractions * np.log2(np.where(fractions > 0, fractions, 1))
        ).sum(axis=1),
        **{
            f"{name}_share": fractions[:, list(members)].sum(axis=1)
            for name, members in _BYTE_CLASSES.items()
        },
    }


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    lengths = pc.binary_length(words.values).to_numpy().astype(np.float64)
    mean, mean_square = (
        _group_mean(values, words.owners, words.counts)
        for values in (lengths, lengths**2)
    )
    return {
        "log_words": np.log1p(words.counts),
        "log_mean_word_length": np.log1p(mean),
        "log_word_length_variance": np.log1p(np.maximum(mean_square - mean**2, 0)),
        "log_longest_word": np.log1p(
            _group_max(lengths, words.owners, len(words.counts))
        ),
        "short_word_share": _group_mean(lengths <= 3, words.owners, words.counts),
        "single_letter_share": _group_mean(lengths == 1, words.owners, words.counts),
    }


def _repetition_statistics(words: Words) -> dict[str, np.ndarray]:
    codes = words.vocabulary[1]
    adjacent_repeats = (codes == np.roll(codes, -1)) & words.starts_run(2)
    statistics = {
        "stutter_share": _group_mean(adjacent_repeats, words.owners, words.counts)
    }
    hashes = words.hashes()
    for width in (1, 2, 5):
        ngram_starts = words.starts_run(width)
        counts, text_ids = _group_value_counts(
            rolling_hashes(hashes, width)[ngram_starts], words.owners[ngram_starts]
        )
        max_repeats = _group_max(counts - 1, text_ids, len(words.counts))
        statistics[f"repeated_{width}_gram_share"] = _group_mean(
            counts - 1, text_ids, words.counts
        )
        statistics[f"top_{width}_gram_share"] = max_repeats / np.maximum(
            words.counts, 1
        )
    return statistics


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    split = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(split.flatten())
    lengths = pc.binary_length(lines).to_numpy()
    nonempty = lengths > 0
    lines = lines.filter(nonempty)
    lengths = lengths[nonempty]
    text_ids = segment_ids(split.value_lengths().to_numpy())[nonempty]
    counts = np.bincount(text_ids, minlength=len(texts))
    frequencies, frequency_text_ids = _group_value_counts(
        lines.dictionary_encode().indices.to_numpy(), text_ids
    )
    return {
        "log_lines": np.log1p(counts),
        "log_mean_line_length": np.log1p(_group_mean(lengths, text_ids, counts)),
        "short_line_share": _group_mean(lengths < 30, text_ids, counts),
        "finished_line_share": _group_mean(
            np.asarray(pc.ends_with(lines, ".")), text_ids, counts
        ),
        "repeated_line_share": _group_mean(frequencies - 1, frequency_text_ids, counts),
    }
