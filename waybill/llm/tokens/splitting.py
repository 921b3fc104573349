"""Pre-tokenization: split text into separately encoded pre-tokens, using Unicode 16 tables to match tiktoken."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex

from waybill.llm.arrays import to_strings

# Code points assigned as letters or digits after Unicode 16. ``regex`` recognizes them, but tiktoken does not.
_POST_UNICODE_16_LETTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD
    323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_DIGITS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"
_NONCHARACTER = "\uffff"


def _build_character_class(ranges: str) -> str:
    """Build a regex character class from hexadecimal code points and code point ranges."""
    char_ranges = (
        "-".join(chr(int(bound, 16)) for bound in span.split("-"))
        for span in ranges.split()
    )
    return f"[{''.join(char_ranges)}]"


_POST_UNICODE_16_PATTERN = regex.compile(
    _build_character_class(_POST_UNICODE_16_LETTERS + _POST_UNICODE_16_DIGITS)
)


def split_texts(texts: pa.Array, pattern: regex.Pattern) -> Iterator[list[str]]:
    """Yield the matches of ``pattern`` in each text. Post-Unicode 16 characters count as neither letters nor digits."""
    for text, has_new_chars in zip(
        to_strings(texts),
        pc.match_substring_regex(texts, _POST_UNICODE_16_PATTERN.pattern).to_pylist(),
    ):
        if has_new_chars:
            yield [
                text[match.start() : match.end()]
                for match in pattern.finditer(
                    _POST_UNICODE_16_PATTERN.sub(_NONCHARACTER, text)
                )
            ]
        else:
            yield pattern.findall(text, concurrent=False)
