"""Linear-time byte-pair encoding using longest matches and backtracking.

A token sequence is a valid encoding if and only if every token and every adjacent pair re-encodes to itself in
isolation. The encoder therefore takes the longest token compatible with the previous one, and backtracks to a shorter
one at a dead end. Only one valid sequence leads to each offset, so no dead end is visited twice.
"""

from __future__ import annotations

import base64
import math
from array import array
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex

from waybill.llm.arrays import lengths_to_offsets, to_list_array
from waybill.llm.tokens.memo import MemoCache
from waybill.llm.tokens.splitting import split_texts

_MAX_CACHED_CHARACTERS = 2_500_000
_MAX_CACHED_PAIRS = 300_000


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file into a token-to-rank mapping. Each line contains a base64-encoded token and its rank."""
    lines = (line.rpartition(b" ") for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


class BacktrackingEncoder:
    """Encodes each match of ``pattern`` using ``ranks``. Bytes are stored as Latin-1 strings for the automaton."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._most_letters = max(map(len, self._ranks))
        # Each automaton state stores the longest token that is a prefix of it.
        self._automaton = ahocorasick.Automaton()
        for state in sorted(
            {token[:end] for token in self._ranks for end in range(1, len(token) + 1)}
        ):
            self._automaton.add_word(
                state,
                state if state in self._ranks else self._automaton.get(state[:-1]),
            )
        self._pattern = regex.compile(pattern)
        self._merges = MemoCache(self._merges_of, sum(map(len, self._ranks)))
        self._compatible = MemoCache(self._stay_apart, 2 * _MAX_CACHED_PAIRS)
        self._packed_ids = MemoCache(self._encode_piece, _MAX_CACHED_CHARACTERS)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        get_ids = self._packed_ids.__getitem__
        packed = [
            b"".join(map(get_ids, pre_tokens))
            for pre_tokens in split_texts(texts, self._pattern)
        ]
        return to_list_array(
            np.frombuffer(b"".join(packed), np.int32),
            lengths_to_offsets([len(ids) // 4 for ids in packed]),
        )

    def _encode_piece(self, pre_token: str) -> bytes:
        chars = pre_token.encode().decode("latin-1")
        tokens = [chars] if chars in self._ranks else self._backtrack(chars)
        return array("i", [self._ranks[token] for token in tokens]).tobytes()

    def _backtrack(self, chars: str) -> list[str]:
        prefix_length = self._automaton.longest_prefix
        longest_token = self._automaton.get
        compatible = self._compatible
        tokens, offset = [""], 0
        while lookahead := chars[offset : offset + self._most_letters]:
            token = longest_token(lookahead[: prefix_length(lookahead)])
            while not compatible[tokens[-1], token]:
                while len(token) == 1:
                    token = tokens.pop()
                    offset -= len(token)
                token = longest_token(token[:-1])
            tokens.append(token)
            offset += len(token)
        return tokens[1:]

    def _merges_of(self, token: str) -> list[tuple[float, str, str]]:
        """Return a token's merges in isolation: each merge's rank, and the first and last parts before that merge.

        The last entry is the final state, with an infinite rank.
        """
        parts, merges = list(token), []
        while True:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            merges.append(
                (min_rank := min(ranks, default=math.inf), parts[0], parts[-1])
            )
            if min_rank == math.inf:
                return merges
            idx = ranks.index(min_rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Check whether a pair re-encodes to the same two tokens. The left one is empty at the start of the input."""
        left, right = pair
        right_merges = self._merges[right]
        if right_merges[-1][1] != right or not left:
            return right_merges[-1][1] == right
        # Replay both tokens' merges by rank, leftmost first, until a merge across the boundary takes priority.
        left_merges = self._merges[left]
        left_idx = 0
        right_idx = 0
        while True:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                left_merges[left_idx],
                right_merges[right_idx],
            )
            boundary_rank = self._ranks.get(left_tail + right_head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_idx += 1
            else:
                right_idx += 1
