"""Whitespace tokenisation and word n-gram hashing for batches of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from waybill.llm.arrays import lengths_to_offsets, segment_ids

# The two multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words:
    """The words of a batch of texts as one flat array. Texts are split on spaces and U+0009 to U+000D."""

    def __init__(self, texts: pa.Array) -> None:
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        self.values = tokens if is_word.all() else tokens.filter(is_word)
        self.offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.values)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return segment_ids(self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - self.offsets[self.owners]

    @cached_property
    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """The dictionary encoding: the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def starts_run(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the words that start a full n-gram of ``ngram_size`` words within their text."""
        return self.positions + ngram_size <= self.counts[self.owners]

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        vocab, indices = self.vocabulary
        vocab_bytes = vocab.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.array(
            [xxhash.xxh3_64_intdigest(word, seed) for word in vocab_bytes], np.uint64
        )[indices]


def word_starts(text: bytes) -> np.ndarray:
    """Return the byte offset at which each word starts."""
    byte_values = np.frombuffer(text, np.uint8)
    in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    return np.flatnonzero(in_word & np.diff(in_word, prepend=False))


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result is order-sensitive."""
    mixed = left * _HASH_MULTIPLIERS[0] + right
    mixed ^= mixed >> np.uint64(31)
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the ``window_size`` hashes starting at each position. Incomplete windows at the end get arbitrary values.

    The window doubles at each step, so the cost is logarithmic in ``window_size``.
    """
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = _combine_hashes(hashes, np.roll(hashes, -step))
        current_size += step
    return hashes
