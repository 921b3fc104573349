"""Encode text with the tokenizers library, caching token ids per word to avoid repeated calls."""

from __future__ import annotations

import json
from array import array
from codecs import charmap_decode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from waybill.llm.arrays import to_list_array
from waybill.llm.tokens.memo import BatchMemoCache
from waybill.llm.words import Words

_MAX_CACHED_BYTES = 3_500_000

# Word-level BPE preprocessing: lowercase the text and keep the pre-tokens that match this pattern.
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# The byte-level alphabet maps printable bytes to their Latin-1 characters, and the rest to U+0100 onwards.
_UNPRINTABLE_BYTE_CODE_POINTS = {
    byte: 0x100 + idx
    for idx, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
_BYTE_ALPHABET = "".join(
    chr(_UNPRINTABLE_BYTE_CODE_POINTS.get(byte, byte)) for byte in range(256)
)
# A word of lowercase Latin-1 letters is a single pre-token and needs no normalization.
_NORMALIZED_WORD_PATTERN = "^[a-zß-öø-ÿ]+$"
# Text below the combining marks is already in NFC and lowercases identically in all Unicode versions.
_FIRST_COMBINING_MARK = "\u0300"


class WordTokenizer:
    """A tokenizer loaded from JSON that appends ``end_id`` to each text. Ids are packed as integers of ``id_type``.

    With a word-level BPE, ids are cached per word and concatenated. Any other tokenizer falls back to encoding whole
    texts, which is several times slower.
    """

    def __init__(self, definition: bytes, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.min_scalar_type(
            max(end_id, *self._tokenizer.get_vocab().values())
        )
        self._end = self._pack([end_id])
        self._is_word_level = _is_word_level(json.loads(definition))
        self._pieces, self._tokenize = (
            regex.compile(_PRE_TOKEN_PATTERN).findall,
            self._tokenizer.model.tokenize,
        )
        self._word_ids = BatchMemoCache(self._encode_words, _MAX_CACHED_BYTES)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text."""
        if self._is_word_level:
            words = Words(_pre_normalize_texts(texts))
            distinct_words, indices = words.vocabulary
            ids_per_word = self._word_ids.look_up(distinct_words.cast(pa.binary()))
            packed = pc.binary_join(
                to_list_array(ids_per_word.take(indices), words.offsets), b""
            )
        else:
            packed = pa.array(
                list(map(self._encode_text, _as_bytes(texts))), pa.binary()
            )
        return pc.binary_join_element_wise(packed, self._end, b"")

    def _encode_text(self, text: bytes) -> bytes:
        return self._pack(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        normalized_mask = (
            pc.match_substring_regex(words.view(pa.string()), _NORMALIZED_WORD_PATTERN)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        packed = [
            (
                self._pack(
                    [
                        token.id
                        for token in self._tokenize(
                            charmap_decode(word, "strict", _BYTE_ALPHABET)[0]
                        )
                    ]
                )
                if is_normalized
                else self._encode_word(word)
            )
            for word, is_normalized in zip(_as_bytes(words), normalized_mask)
        ]
        return pa.array(packed, pa.binary())

    def _encode_word(self, word_bytes: bytes) -> bytes:
        """Encode one word. Simple words bypass the library's preprocessing, which dominates its runtime."""
        word = word_bytes.decode(errors="replace")
        if "<" in word or not (word.isascii() or max(word) < _FIRST_COMBINING_MARK):
            return self._encode_text(word_bytes)
        word = word.lower()
        pre_tokens = [word] if word.isalpha() else self._pieces(word)
        if not (word.isascii() and word.isprintable()):
            pre_tokens = [
                pre_token.encode().decode("latin-1").translate(_BYTE_ALPHABET)
                for pre_token in pre_tokens
            ]
        return self._pack(
            [
                token.id
                for pre_token in pre_tokens
                for token in self._tokenize(pre_token)
            ]
        )

    def _pack(self, ids: list[int]) -> bytes:
        return array(self.id_type.char, ids).tobytes()


def _is_word_level(definition: dict) -> bool:
    return (
        definition["normalizer"] == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and definition["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and all(
            regex.fullmatch(r"<\S+>", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _pre_normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize texts so that "Word", "word," and "word." share a cache entry, without changing their token ids.

    A text is left unchanged if this could affect a special token, a combining sequence, or a run of punctuation.
    """
    normalized = pc.replace_substring_regex(
        pc.ascii_lower(texts), r"\b[.,;:!?]", r" \0"
    )
    return pc.if_else(
        pc.match_substring_regex(texts, r"<|[\x{300}-\x{36F}]|_[.,;:!?]"),
        texts,
        normalized,
    )


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
