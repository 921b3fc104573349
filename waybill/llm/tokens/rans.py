"""A static range asymmetric numeral system (rANS; Duda 2013) with interleaved lanes (Giesen 2014).

Symbol ``i`` of a block belongs to lane ``i % num_lanes``. Each lane has a 64-bit state, and all lanes emit 32-bit words
to one stream, so each coding step is a few numpy operations vectorized across the lanes.
"""

from __future__ import annotations

import zlib
from functools import cached_property

import numpy as np

_SCALE_BITS = 20
_SCALE = 1 << _SCALE_BITS
_WORD_BITS = 32
_LOWEST_STATE = 1 << 31
# A lane's final state costs 8 bytes, about 1% of the encoded size of this many symbols.
_SYMBOLS_PER_LANE = 512


class CorruptTokenFile(ValueError):
    """Raised when stored tokens fail a checksum or do not match their frequency table."""


class FrequencyTable:
    """Symbol probabilities quantized to units of 2^-20. All blocks of a corpus share one table."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequencies = frequencies.astype(np.uint64)
        if self._frequencies.sum() != _SCALE:
            raise CorruptTokenFile("The frequency table does not add up.")
        self._starts = np.cumsum(self._frequencies) - self._frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Normalize counts, keeping observed symbols nonzero. The most frequent symbol gets the rounding remainder."""
        present = counts > 0
        free_slots = _SCALE - int(present.sum())
        if free_slots < 0:
            raise ValueError(f"At most {_SCALE} different symbols can be coded.")
        frequencies = (counts / max(counts.sum(), 1) * free_slots).astype(
            np.int64
        ) + present
        frequencies[counts.argmax()] += _SCALE - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, content: bytes) -> FrequencyTable:
        """Deserialize a table produced by :meth:`to_bytes`."""
        return cls(np.frombuffer(content, "<u4"))

    def to_bytes(self) -> bytes:
        """Serialize the frequencies as little-endian 32-bit integers."""
        return self._frequencies.astype("<u4").tobytes()

    @cached_property
    def checksum(self) -> int:
        """The CRC-32 stored in each block to identify the table it was encoded with."""
        return zlib.crc32(self.to_bytes())

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        symbols = np.arange(
            len(self._frequencies), dtype=np.min_scalar_type(len(self._frequencies))
        )
        return np.repeat(symbols, self._frequencies.astype(np.int64))

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``symbols`` and return the final lane states, which initialize the decoder, and the word stream."""
        num_lanes = len(symbols) // _SYMBOLS_PER_LANE + 1
        states = np.full(num_lanes, _LOWEST_STATE, np.uint64)
        emitted_words = [np.empty(0, np.uint32)]
        for start in reversed(range(0, len(symbols), num_lanes)):
            lane_symbols = symbols[start : start + num_lanes].astype(np.intp)
            state = states[: len(lane_symbols)]
            frequency = self._frequencies[lane_symbols]
            if not frequency.all():
                raise ValueError("A symbol is missing from the frequency table.")
            overflow = np.flatnonzero(state >> (63 - _SCALE_BITS) >= frequency)
            emitted_words.append(state[overflow].astype(np.uint32))
            state[overflow] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << _SCALE_BITS) + remainder + self._starts[lane_symbols]
            )
        return states, np.concatenate(emitted_words[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` symbols from the states and words returned by :meth:`encode`."""
        states = states.astype(np.uint64)
        symbols = np.empty(count, np.int32)
        words_read = 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slot = state & (_SCALE - 1)
            lane_symbols = self._symbol_of_slot[slot.view(np.int64)].astype(np.intp)
            symbols[start : start + len(lane_symbols)] = lane_symbols
            state[:] = (
                self._frequencies[lane_symbols] * (state >> _SCALE_BITS)
                + slot
                - self._starts[lane_symbols]
            )
            underflow = np.flatnonzero(state < _LOWEST_STATE)
            state[underflow] = (
                state[underflow] << _WORD_BITS
                | words[words_read : words_read + len(underflow)]
            )
            words_read += len(underflow)
        if words_read != len(words) or (states != _LOWEST_STATE).any():
            raise CorruptTokenFile("The lanes did not return to their first state.")
        return symbols
